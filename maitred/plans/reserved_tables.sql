-- Dining tables named by at least one booking request.
SELECT t.table_id AS reserved_tables FROM dining_table t
WHERE EXISTS (SELECT 1 FROM reservation r WHERE r.table_id = t.table_id)

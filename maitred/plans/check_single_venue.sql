-- Tabs and booking requests naming both venues or neither.
SELECT 'tab' AS table_name, tab_id AS row_id, CASE WHEN table_id IS NULL THEN 'neither' ELSE 'both' END AS problem
FROM tab WHERE (table_id IS NULL) = (lounge_id IS NULL)
UNION ALL
SELECT DISTINCT 'reservation', seq, CASE WHEN table_id IS NULL THEN 'neither' ELSE 'both' END
FROM reservation WHERE (table_id IS NULL) = (lounge_id IS NULL)

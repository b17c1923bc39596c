-- Booking requests per (table_id, lounge_id) pair.
SELECT table_id, lounge_id, CAST(COUNT(*) AS BIGINT) AS number_of_reservations
FROM (SELECT DISTINCT ON (seq) * FROM reservation)
GROUP BY table_id, lounge_id

-- Consecutive booking numbers in arrival order, from 1.
SELECT seq, CAST(row_number() OVER (ORDER BY seq) AS BIGINT) AS booking_no
FROM (SELECT DISTINCT seq FROM reservation)

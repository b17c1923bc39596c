-- Orders whose time is earlier than the latest time of the orders that arrived before them.
WITH m AS (SELECT DISTINCT ON (seq) * FROM tab_order WHERE date_time IS NOT NULL),
h AS (SELECT *, max(date_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM m)
SELECT seq, order_id, date_time, CAST(epoch(mark - date_time) AS BIGINT) AS lateness_seconds
FROM h WHERE date_time < mark

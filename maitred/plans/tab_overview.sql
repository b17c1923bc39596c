-- Every tab with its stored total and number of orders.
WITH o AS (SELECT DISTINCT ON (seq) * FROM tab_order)
SELECT t.tab_id, t.total_sum, t.table_id, t.lounge_id, CAST(COUNT(o.order_id) AS BIGINT) AS order_amount
FROM tab t LEFT JOIN o ON o.tab_id = t.tab_id
GROUP BY t.tab_id, t.total_sum, t.table_id, t.lounge_id
ORDER BY t.tab_id

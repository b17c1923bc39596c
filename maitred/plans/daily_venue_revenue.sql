-- Revenue and orders per venue and calendar day.
WITH o AS (SELECT DISTINCT ON (seq) * FROM tab_order),
     i AS (SELECT DISTINCT ON (seq) * FROM order_item),
     v AS (SELECT tab_id,
                  CASE WHEN table_id IS NOT NULL THEN 'table' ELSE 'lounge' END AS venue_kind,
                  coalesce(table_id, lounge_id) AS venue_id
           FROM tab WHERE (table_id IS NULL) <> (lounge_id IS NULL))
SELECT v.venue_kind, v.venue_id, CAST(o.date_time AS DATE) AS day,
       CAST(COUNT(DISTINCT o.seq) AS BIGINT) AS orders,
       CAST(SUM(i.quantity * p.price) AS DECIMAL(18,2)) AS revenue
FROM i JOIN o ON i.order_id = o.order_id
       JOIN v ON o.tab_id = v.tab_id
       JOIN product p ON i.product_id = p.product_id
WHERE o.date_time IS NOT NULL
GROUP BY 1, 2, 3

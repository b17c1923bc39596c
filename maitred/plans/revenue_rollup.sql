-- Revenue per venue kind and month, subtotals per kind and a grand total.
WITH o AS (SELECT DISTINCT ON (seq) * FROM tab_order),
     i AS (SELECT DISTINCT ON (seq) * FROM order_item),
     v AS (SELECT tab_id,
                  CASE WHEN table_id IS NOT NULL THEN 'table' ELSE 'lounge' END AS venue_kind
           FROM tab WHERE (table_id IS NULL) <> (lounge_id IS NULL))
SELECT v.venue_kind, strftime(o.date_time, '%Y-%m') AS month,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(i.quantity * p.price) AS DECIMAL(18,2)) AS revenue
FROM i JOIN o ON i.order_id = o.order_id
       JOIN v ON o.tab_id = v.tab_id
       JOIN product p ON i.product_id = p.product_id
WHERE o.date_time IS NOT NULL
GROUP BY ROLLUP (v.venue_kind, strftime(o.date_time, '%Y-%m'))

-- The five products with most units per month, ties kept.
WITH o AS (SELECT DISTINCT ON (seq) * FROM tab_order),
     i AS (SELECT DISTINCT ON (seq) * FROM order_item),
     u AS (SELECT strftime(o.date_time, '%Y-%m') AS month, i.product_id, SUM(i.quantity) AS units
           FROM i JOIN o ON i.order_id = o.order_id
           WHERE o.date_time IS NOT NULL AND i.quantity IS NOT NULL
             AND i.product_id IN (SELECT product_id FROM product)
           GROUP BY 1, 2),
     r AS (SELECT *, RANK() OVER (PARTITION BY month ORDER BY units DESC) AS rnk FROM u)
SELECT month, product_id, CAST(units AS BIGINT) AS units, CAST(rnk AS INTEGER) AS rank
FROM r WHERE rnk <= 5

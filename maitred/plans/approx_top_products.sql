-- Products with at least one percent of all order-line messages (exact counts).
WITH i AS (SELECT DISTINCT ON (seq) * FROM order_item),
     c AS (SELECT product_id, COUNT(*) AS lines FROM i GROUP BY product_id),
     n AS (SELECT SUM(lines) AS n FROM c)
SELECT product_id, CAST(lines AS DOUBLE) AS lines, CAST(lines AS DOUBLE) / n AS share
FROM c, n WHERE lines >= 0.01 * n

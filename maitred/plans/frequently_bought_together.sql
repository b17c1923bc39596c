-- Product pairs in at least 20 baskets, with support and confidence.
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_item
           WHERE order_id IS NOT NULL AND product_id IN (SELECT product_id FROM product)),
     h AS (SELECT product_id, COUNT(*) AS baskets FROM b GROUP BY product_id),
     pr AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS support
            FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
            GROUP BY 1, 2 HAVING COUNT(*) >= 20)
SELECT pr.product_a, pr.product_b, CAST(pr.support AS BIGINT) AS support,
       CAST(pr.support AS DOUBLE) / h.baskets AS confidence
FROM pr JOIN h ON pr.product_a = h.product_id

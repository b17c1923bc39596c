-- Order lines per product name and price with a price band.
WITH i AS (SELECT DISTINCT ON (seq) * FROM order_item)
SELECT p.name, p.price, CAST(COUNT(i.seq) AS BIGINT) AS order_count,
       CASE WHEN p.price >= 25 THEN 'Expensive' WHEN p.price >= 10 THEN 'Normal price'
            ELSE 'Low cost' END AS price_category
FROM product p LEFT JOIN i ON p.product_id = i.product_id
GROUP BY p.name, p.price
ORDER BY order_count DESC

-- Units sold and distinct orders per product, unsold products included.
WITH i AS (SELECT DISTINCT ON (seq) * FROM order_item)
SELECT p.product_id, p.name, p.price, CAST(SUM(i.quantity) AS BIGINT) AS total_sold,
       CAST(COUNT(DISTINCT i.order_id) AS BIGINT) AS total_orders
FROM product p LEFT JOIN i ON p.product_id = i.product_id
GROUP BY p.product_id, p.name, p.price

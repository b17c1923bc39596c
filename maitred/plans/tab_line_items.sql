-- The itemized bill of tab 1 at current prices.
WITH o AS (SELECT DISTINCT ON (seq) * FROM tab_order),
     i AS (SELECT DISTINCT ON (seq) * FROM order_item)
SELECT o.order_id, strftime(o.date_time, '%Y-%m-%d %H:%M:%S') AS time_ordered,
       p.name AS product_name, i.quantity, p.price,
       CAST(i.quantity * p.price AS DECIMAL(18,2)) AS total_price
FROM o JOIN i ON o.order_id = i.order_id JOIN product p ON i.product_id = p.product_id
WHERE o.tab_id = 1

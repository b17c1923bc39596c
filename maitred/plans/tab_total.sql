-- Tab 1's bill at current prices.
WITH o AS (SELECT DISTINCT ON (seq) * FROM tab_order),
     i AS (SELECT DISTINCT ON (seq) * FROM order_item)
SELECT o.tab_id, CAST(SUM(i.quantity * p.price) AS DECIMAL(18,2)) AS tab_total
FROM o JOIN i ON o.order_id = i.order_id JOIN product p ON i.product_id = p.product_id
WHERE o.tab_id = 1
GROUP BY o.tab_id

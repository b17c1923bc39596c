-- Every non-empty bill at current prices with its venue.
WITH o AS (SELECT DISTINCT ON (seq) * FROM tab_order),
     i AS (SELECT DISTINCT ON (seq) * FROM order_item)
SELECT t.tab_id, CAST(SUM(i.quantity * p.price) AS DECIMAL(18,2)) AS tab_total, t.table_id, t.lounge_id
FROM i JOIN o ON i.order_id = o.order_id
       JOIN tab t ON o.tab_id = t.tab_id
       JOIN product p ON i.product_id = p.product_id
GROUP BY t.tab_id, t.table_id, t.lounge_id

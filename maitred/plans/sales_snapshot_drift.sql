-- Product sales over the first half of the line messages against all of them.
WITH i AS (SELECT DISTINCT ON (seq) * FROM order_item),
     c AS (SELECT min(seq) + (max(seq) - min(seq)) // 2 AS cutoff FROM order_item),
     cur AS (SELECT p.product_id, SUM(i.quantity) AS sold, COUNT(DISTINCT i.order_id) AS orders
             FROM product p LEFT JOIN i ON p.product_id = i.product_id GROUP BY p.product_id),
     old AS (SELECT p.product_id, SUM(i.quantity) AS sold, COUNT(DISTINCT i.order_id) AS orders
             FROM product p LEFT JOIN (SELECT * FROM i, c WHERE i.seq <= c.cutoff) i
                  ON p.product_id = i.product_id GROUP BY p.product_id)
SELECT cur.product_id, CAST(old.sold AS BIGINT) AS snapshot_sold, CAST(cur.sold AS BIGINT) AS current_sold,
       CAST(old.orders AS BIGINT) AS snapshot_orders, CAST(cur.orders AS BIGINT) AS current_orders
FROM cur JOIN old ON cur.product_id = old.product_id
WHERE old.sold IS DISTINCT FROM cur.sold OR old.orders IS DISTINCT FROM cur.orders

-- Top ten employees per month by revenue of the orders they took, ties kept.
WITH o AS (SELECT DISTINCT ON (seq) * FROM tab_order),
     i AS (SELECT DISTINCT ON (seq) * FROM order_item),
     r AS (SELECT strftime(o.date_time, '%Y-%m') AS month, o.employee_id,
                  SUM(i.quantity * p.price) AS revenue
           FROM i JOIN o ON i.order_id = o.order_id JOIN product p ON i.product_id = p.product_id
           WHERE o.employee_id IS NOT NULL AND o.date_time IS NOT NULL
             AND i.quantity IS NOT NULL AND p.price IS NOT NULL
           GROUP BY 1, 2),
     k AS (SELECT *, RANK() OVER (PARTITION BY month ORDER BY revenue DESC) AS rnk FROM r)
SELECT month, employee_id, CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(rnk AS INTEGER) AS rank
FROM k WHERE rnk <= 10

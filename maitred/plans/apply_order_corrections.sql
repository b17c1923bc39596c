-- Accepted order lines that were sent again, with the quantity of the latest repeat.
WITH o AS (SELECT DISTINCT ON (seq) * FROM tab_order),
ot AS (SELECT order_id, tab_id FROM (SELECT order_id, tab_id, row_number() OVER (PARTITION BY order_id ORDER BY seq) AS rn
                                     FROM o WHERE order_id IS NOT NULL) WHERE rn = 1),
i AS (SELECT DISTINCT ON (seq) * FROM order_item),
c AS (SELECT i.*, ot.tab_id, p.price,
             CASE WHEN i.quantity IS NULL THEN 'not_null'
                  WHEN ot.order_id IS NULL OR p.product_id IS NULL THEN 'fk' END AS r0
      FROM i LEFT JOIN ot ON i.order_id = ot.order_id LEFT JOIN product p ON i.product_id = p.product_id),
k AS (SELECT *, CASE WHEN r0 IS NULL AND seq > min(CASE WHEN r0 IS NULL THEN seq END) OVER (PARTITION BY order_id, product_id)
                     THEN 'pk' ELSE r0 END AS rule
      FROM c),
r AS (SELECT order_id, product_id, arg_max(quantity, seq) AS new_quantity, count(*) AS corrections
      FROM k WHERE rule = 'pk' GROUP BY order_id, product_id)
SELECT k.order_id, k.product_id, k.tab_id, k.quantity AS old_quantity, r.new_quantity, r.corrections,
       CAST(k.price * (r.new_quantity - k.quantity) AS DECIMAL(18,2)) AS value_change
FROM k JOIN r ON k.order_id = r.order_id AND k.product_id = r.product_id
WHERE k.rule IS NULL

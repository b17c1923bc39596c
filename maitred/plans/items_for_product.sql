-- All order lines of product 000000008.
SELECT order_id, product_id, quantity
FROM (SELECT DISTINCT ON (seq) * FROM order_item)
WHERE product_id = '000000008'

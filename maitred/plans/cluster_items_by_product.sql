-- The clustered copy holds every order line exactly as given.
SELECT order_id, product_id, quantity, seq FROM order_item

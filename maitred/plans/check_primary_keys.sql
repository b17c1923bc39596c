-- Key values that are NULL or held by more than one row.
SELECT 'person' AS table_name, person_id AS key_value, CASE WHEN person_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS violation, CAST(count(*) AS BIGINT) AS row_count FROM person GROUP BY person_id HAVING person_id IS NULL OR count(*) > 1
UNION ALL SELECT 'guest', person_id, CASE WHEN person_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END, count(*) FROM guest GROUP BY person_id HAVING person_id IS NULL OR count(*) > 1
UNION ALL SELECT 'staff', person_id, CASE WHEN person_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END, count(*) FROM staff GROUP BY person_id HAVING person_id IS NULL OR count(*) > 1
UNION ALL SELECT 'dining_table', CAST(table_id AS VARCHAR), CASE WHEN table_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END, count(*) FROM dining_table GROUP BY table_id HAVING table_id IS NULL OR count(*) > 1
UNION ALL SELECT 'lounge', CAST(lounge_id AS VARCHAR), CASE WHEN lounge_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END, count(*) FROM lounge GROUP BY lounge_id HAVING lounge_id IS NULL OR count(*) > 1
UNION ALL SELECT 'product', product_id, CASE WHEN product_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END, count(*) FROM product GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL SELECT 'tab', CAST(tab_id AS VARCHAR), CASE WHEN tab_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END, count(*) FROM tab GROUP BY tab_id HAVING tab_id IS NULL OR count(*) > 1
UNION ALL SELECT 'tab_order', CAST(order_id AS VARCHAR), CASE WHEN order_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END, count(*) FROM tab_order GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
UNION ALL SELECT 'reservation', CAST(reservation_id AS VARCHAR), CASE WHEN reservation_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END, count(*) FROM reservation GROUP BY reservation_id HAVING reservation_id IS NULL OR count(*) > 1
UNION ALL SELECT 'order_item', k, CASE WHEN k IS NULL THEN 'null_key' ELSE 'duplicate_key' END, count(*)
  FROM (SELECT CASE WHEN order_id IS NOT NULL AND product_id IS NOT NULL THEN CAST(order_id AS VARCHAR) || '|' || product_id END AS k FROM order_item)
  GROUP BY k HAVING k IS NULL OR count(*) > 1

-- Order messages without a tab and line messages without a quantity.
SELECT DISTINCT 'tab_order' AS table_name, seq, 'tab_id' AS column_name FROM tab_order WHERE tab_id IS NULL
UNION ALL
SELECT DISTINCT 'order_item', seq, 'quantity' FROM order_item WHERE quantity IS NULL

-- Reference values that match no row of the referred table.
SELECT 'guest.person_id' AS reference, CAST(c.person_id AS VARCHAR) AS missing_value, CAST(count(*) AS BIGINT) AS row_count
FROM guest c WHERE c.person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM person x WHERE x.person_id = c.person_id)
GROUP BY c.person_id
UNION ALL
SELECT 'staff.person_id' AS reference, CAST(c.person_id AS VARCHAR) AS missing_value, CAST(count(*) AS BIGINT) AS row_count
FROM staff c WHERE c.person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM person x WHERE x.person_id = c.person_id)
GROUP BY c.person_id
UNION ALL
SELECT 'reservation.customer_id' AS reference, CAST(c.customer_id AS VARCHAR) AS missing_value, CAST(count(*) AS BIGINT) AS row_count
FROM reservation c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM guest x WHERE x.person_id = c.customer_id)
GROUP BY c.customer_id
UNION ALL
SELECT 'reservation.table_id' AS reference, CAST(c.table_id AS VARCHAR) AS missing_value, CAST(count(*) AS BIGINT) AS row_count
FROM reservation c WHERE c.table_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dining_table x WHERE x.table_id = c.table_id)
GROUP BY c.table_id
UNION ALL
SELECT 'reservation.lounge_id' AS reference, CAST(c.lounge_id AS VARCHAR) AS missing_value, CAST(count(*) AS BIGINT) AS row_count
FROM reservation c WHERE c.lounge_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lounge x WHERE x.lounge_id = c.lounge_id)
GROUP BY c.lounge_id
UNION ALL
SELECT 'tab.table_id' AS reference, CAST(c.table_id AS VARCHAR) AS missing_value, CAST(count(*) AS BIGINT) AS row_count
FROM tab c WHERE c.table_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dining_table x WHERE x.table_id = c.table_id)
GROUP BY c.table_id
UNION ALL
SELECT 'tab.lounge_id' AS reference, CAST(c.lounge_id AS VARCHAR) AS missing_value, CAST(count(*) AS BIGINT) AS row_count
FROM tab c WHERE c.lounge_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lounge x WHERE x.lounge_id = c.lounge_id)
GROUP BY c.lounge_id
UNION ALL
SELECT 'tab_order.tab_id' AS reference, CAST(c.tab_id AS VARCHAR) AS missing_value, CAST(count(*) AS BIGINT) AS row_count
FROM tab_order c WHERE c.tab_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tab x WHERE x.tab_id = c.tab_id)
GROUP BY c.tab_id
UNION ALL
SELECT 'tab_order.employee_id' AS reference, CAST(c.employee_id AS VARCHAR) AS missing_value, CAST(count(*) AS BIGINT) AS row_count
FROM tab_order c WHERE c.employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff x WHERE x.person_id = c.employee_id)
GROUP BY c.employee_id
UNION ALL
SELECT 'order_item.order_id' AS reference, CAST(c.order_id AS VARCHAR) AS missing_value, CAST(count(*) AS BIGINT) AS row_count
FROM order_item c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tab_order x WHERE x.order_id = c.order_id)
GROUP BY c.order_id
UNION ALL
SELECT 'order_item.product_id' AS reference, CAST(c.product_id AS VARCHAR) AS missing_value, CAST(count(*) AS BIGINT) AS row_count
FROM order_item c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product x WHERE x.product_id = c.product_id)
GROUP BY c.product_id

-- Orders on the tabs of dining table 1.
WITH o AS (SELECT DISTINCT ON (seq) * FROM tab_order)
SELECT strftime(o.date_time, '%Y-%m-%d %H:%M:%S') AS time_ordered, t.table_id, o.order_id, o.employee_id
FROM o JOIN tab t ON o.tab_id = t.tab_id
WHERE t.table_id = 1

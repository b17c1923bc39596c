-- Orders on the tabs of lounge 1.
WITH o AS (SELECT DISTINCT ON (seq) * FROM tab_order)
SELECT strftime(o.date_time, '%Y-%m-%d %H:%M:%S') AS time_ordered, o.order_id, t.lounge_id, o.employee_id
FROM o JOIN tab t ON o.tab_id = t.tab_id
WHERE t.lounge_id = 1

-- Orders with the name of the employee who took them, newest first.
WITH o AS (SELECT DISTINCT ON (seq) * FROM tab_order)
SELECT strftime(o.date_time, '%Y-%m-%d %H:%M:%S') AS time_ordered, p.name, o.order_id
FROM o JOIN staff s ON o.employee_id = s.person_id JOIN person p ON s.person_id = p.person_id
ORDER BY o.date_time DESC NULLS FIRST

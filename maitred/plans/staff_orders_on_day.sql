-- Orders per employee name on 2025-03-30.
WITH o AS (SELECT DISTINCT ON (seq) * FROM tab_order)
SELECT p.name, CAST(COUNT(*) AS BIGINT) AS orders_created
FROM o JOIN staff s ON o.employee_id = s.person_id JOIN person p ON s.person_id = p.person_id
WHERE o.date_time BETWEEN TIMESTAMP '2025-03-30 00:00:00' AND TIMESTAMP '2025-03-30 23:59:59'
GROUP BY p.name

-- Employees with position and contact details.
SELECT s.person_id AS employee_id, s.position, p.name, p.tel, p.email
FROM staff s JOIN person p ON s.person_id = p.person_id

-- Guests with loyalty tier and contact details.
SELECT g.person_id AS customer_id, g.loyalty_tier, p.name, p.tel, p.email
FROM guest g JOIN person p ON g.person_id = p.person_id

-- Bookings with the guest's name, earliest first, to the minute.
WITH r AS (SELECT DISTINCT ON (seq) * FROM reservation)
SELECT r.reservation_id, strftime(r.date_time, '%Y-%m-%d %H:%M') AS reserved_for,
       r.number_of_persons, r.duration, p.name AS customer_name, r.table_id, r.lounge_id
FROM r JOIN guest g ON r.customer_id = g.person_id JOIN person p ON g.person_id = p.person_id
ORDER BY r.date_time ASC NULLS LAST

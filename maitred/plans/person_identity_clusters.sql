-- Persons linked through a shared e-mail or phone number, transitively.
WITH RECURSIVE
k AS (SELECT person_id, 'e:' || lower(trim(email)) AS key FROM person WHERE email IS NOT NULL AND trim(email) <> ''
      UNION
      SELECT person_id, 't:' || right(regexp_replace(tel, '[^0-9]', '', 'g'), 9) FROM person
      WHERE length(regexp_replace(tel, '[^0-9]', '', 'g')) >= 9),
pairs AS (SELECT DISTINCT a.person_id AS p, b.person_id AS q FROM k a JOIN k b ON a.key = b.key),
reach(p, q) AS (SELECT p, q FROM pairs UNION SELECT r.p, pr.q FROM reach r JOIN pairs pr ON r.q = pr.p)
SELECT p AS person_id, min(q) AS cluster_id, CAST(count(DISTINCT q) AS BIGINT) AS cluster_size
FROM reach GROUP BY p HAVING count(DISTINCT q) >= 2

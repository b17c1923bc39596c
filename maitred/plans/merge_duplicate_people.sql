-- One row per cluster of person records: first filled values in id order, and what names them.
WITH RECURSIVE
k AS (SELECT person_id, 'e:' || lower(trim(email)) AS key FROM person WHERE email IS NOT NULL AND trim(email) <> ''
      UNION
      SELECT person_id, 't:' || right(regexp_replace(tel, '[^0-9]', '', 'g'), 9) FROM person
      WHERE length(regexp_replace(tel, '[^0-9]', '', 'g')) >= 9),
pairs AS (SELECT DISTINCT a.person_id AS p, b.person_id AS q FROM k a JOIN k b ON a.key = b.key),
reach(p, q) AS (SELECT p, q FROM pairs UNION SELECT r.p, pr.q FROM reach r JOIN pairs pr ON r.q = pr.p),
c AS (SELECT p AS person_id, min(q) AS cluster_id FROM reach GROUP BY p HAVING count(DISTINCT q) >= 2)
SELECT c.cluster_id AS person_id, CAST(count(*) AS BIGINT) AS records,
       first(p.name ORDER BY c.person_id) FILTER (p.name <> '') AS name,
       first(p.tel ORDER BY c.person_id) FILTER (p.tel <> '') AS tel,
       first(p.email ORDER BY c.person_id) FILTER (p.email <> '') AS email,
       first(g.loyalty_tier ORDER BY c.person_id) FILTER (g.loyalty_tier <> '') AS loyalty_tier,
       first(s.position ORDER BY c.person_id) FILTER (s.position <> '') AS position,
       (SELECT count(DISTINCT r.seq) FROM reservation r JOIN c m ON r.customer_id = m.person_id
        WHERE m.cluster_id = c.cluster_id) AS bookings,
       (SELECT count(DISTINCT o.seq) FROM tab_order o JOIN c m ON o.employee_id = m.person_id
        WHERE m.cluster_id = c.cluster_id) AS orders
FROM c JOIN person p ON p.person_id = c.person_id
LEFT JOIN guest g ON g.person_id = c.person_id LEFT JOIN staff s ON s.person_id = c.person_id
GROUP BY c.cluster_id

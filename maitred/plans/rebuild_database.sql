-- What each stored venue holds after loading, registering, booking, ordering and purging.
WITH
pe1 AS (SELECT nullif(person_id, '') AS person_id, nullif(name, '') AS name, nullif(tel, '') AS tel,
               nullif(email, '') AS email, row_number() OVER () AS pos FROM person),
pe2 AS (SELECT *, CASE WHEN person_id IS NULL OR NOT regexp_full_match(person_id, '[0-9]{6}/[0-9]{4}') THEN 'person_id'
                       WHEN length(person_id) > 11 OR length(name) > 20 OR length(tel) > 15 OR length(email) > 50 THEN 'bounds'
                  END AS r FROM pe1),
pe AS (SELECT *, CASE WHEN r IS NULL AND (person_id IS NULL OR pos > min(CASE WHEN r IS NULL THEN pos END) OVER (PARTITION BY person_id))
                      THEN 'pk' ELSE r END AS rule FROM pe2),
pe_ok AS (SELECT person_id FROM pe WHERE rule IS NULL),
gu1 AS (SELECT nullif(person_id, '') AS person_id, nullif(loyalty_tier, '') AS loyalty_tier, row_number() OVER () AS pos FROM guest),
gu2 AS (SELECT *, CASE WHEN length(loyalty_tier) > 20 THEN 'bounds'
                       WHEN person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM pe_ok) THEN 'fk' END AS r FROM gu1),
gu AS (SELECT *, CASE WHEN r IS NULL AND (person_id IS NULL OR pos > min(CASE WHEN r IS NULL THEN pos END) OVER (PARTITION BY person_id))
                      THEN 'pk' ELSE r END AS rule FROM gu2),
gu_ok AS (SELECT person_id FROM gu WHERE rule IS NULL),
st1 AS (SELECT nullif(person_id, '') AS person_id, nullif(position, '') AS position, row_number() OVER () AS pos FROM staff),
st2 AS (SELECT *, CASE WHEN length(position) > 20 THEN 'bounds'
                       WHEN person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM pe_ok) THEN 'fk' END AS r FROM st1),
st AS (SELECT *, CASE WHEN r IS NULL AND (person_id IS NULL OR pos > min(CASE WHEN r IS NULL THEN pos END) OVER (PARTITION BY person_id))
                      THEN 'pk' ELSE r END AS rule FROM st2),
st_ok AS (SELECT person_id FROM st WHERE rule IS NULL),
dt1 AS (SELECT table_id, row_number() OVER () AS pos FROM dining_table),
dt AS (SELECT *, CASE WHEN table_id IS NULL OR pos > min(pos) OVER (PARTITION BY table_id) THEN 'pk' END AS rule FROM dt1),
dt_ok AS (SELECT table_id FROM dt WHERE rule IS NULL),
lo1 AS (SELECT lounge_id, nullif(services, '') AS services, row_number() OVER () AS pos FROM lounge),
lo2 AS (SELECT *, CASE WHEN length(services) > 50 THEN 'bounds' END AS r FROM lo1),
lo AS (SELECT *, CASE WHEN r IS NULL AND (lounge_id IS NULL OR pos > min(CASE WHEN r IS NULL THEN pos END) OVER (PARTITION BY lounge_id))
                      THEN 'pk' ELSE r END AS rule FROM lo2),
lo_ok AS (SELECT lounge_id FROM lo WHERE rule IS NULL),
pr1 AS (SELECT nullif(product_id, '') AS product_id, nullif(name, '') AS name, price, row_number() OVER () AS pos FROM product),
pr2 AS (SELECT *, CASE WHEN length(product_id) > 9 OR length(name) > 20 THEN 'bounds' END AS r FROM pr1),
pr AS (SELECT *, CASE WHEN r IS NULL AND (product_id IS NULL OR pos > min(CASE WHEN r IS NULL THEN pos END) OVER (PARTITION BY product_id))
                      THEN 'pk' ELSE r END AS rule FROM pr2),
pr_ok AS (SELECT product_id, price FROM pr WHERE rule IS NULL),
tb1 AS (SELECT tab_id, table_id, lounge_id, total_sum, row_number() OVER () AS pos FROM tab),
tb2 AS (SELECT *, CASE WHEN (table_id IS NULL) = (lounge_id IS NULL) THEN 'venue'
                       WHEN (table_id IS NOT NULL AND table_id NOT IN (SELECT table_id FROM dt_ok))
                         OR (lounge_id IS NOT NULL AND lounge_id NOT IN (SELECT lounge_id FROM lo_ok)) THEN 'fk' END AS r FROM tb1),
tb AS (SELECT *, CASE WHEN r IS NULL AND (tab_id IS NULL OR pos > min(CASE WHEN r IS NULL THEN pos END) OVER (PARTITION BY tab_id))
                      THEN 'pk' ELSE r END AS rule FROM tb2),
tb_ok AS (SELECT tab_id, table_id, lounge_id, total_sum FROM tb WHERE rule IS NULL),
registered AS (
WITH person AS (SELECT person_id FROM pe_ok), staff AS (SELECT person_id FROM st_ok), guest AS (SELECT person_id FROM gu_ok),
s AS (SELECT seq, nullif(person_id, '') AS person_id, nullif(name, '') AS name, nullif(tel, '') AS tel,
                  nullif(email, '') AS email, nullif(role, '') AS role, nullif(position, '') AS position,
                  nullif(loyalty_tier, '') AS loyalty_tier
           FROM (SELECT DISTINCT ON (seq) * FROM signup)),
g AS (SELECT s.*, person_id IN (SELECT person_id FROM person) AS stored,
             coalesce(regexp_full_match(person_id, '[0-9]{6}/[0-9]{4}'), false)
               AND coalesce(length(name) <= 20, true) AND coalesce(length(tel) <= 15, true)
               AND coalesce(length(email) <= 50, true) AS valid
      FROM s WHERE role IN ('employee', 'customer')),
w AS (SELECT person_id, min(seq) AS first_seq FROM g WHERE NOT stored AND valid GROUP BY person_id),
ps AS (SELECT g.*, CASE WHEN stored THEN 'skipped'
                        WHEN w.first_seq IS NULL OR g.seq < w.first_seq THEN 'error'
                        WHEN g.seq = w.first_seq THEN 'inserted' ELSE 'skipped' END AS pstatus
       FROM g LEFT JOIN w ON g.person_id = w.person_id),
rr AS (SELECT ps.*, CASE WHEN role = 'employee' THEN position ELSE loyalty_tier END AS field,
              CASE WHEN role = 'employee' THEN person_id IN (SELECT person_id FROM staff)
                   ELSE person_id IN (SELECT person_id FROM guest) END AS has_role
       FROM ps WHERE pstatus <> 'error'),
rw AS (SELECT person_id, role, min(seq) AS first_seq FROM rr
       WHERE NOT has_role AND coalesce(length(field) <= 20, true) GROUP BY person_id, role),
rs AS (SELECT rr.seq, rr.person_id, CASE WHEN has_role THEN 'skipped'
                                         WHEN rw.first_seq IS NULL OR rr.seq < rw.first_seq THEN 'error'
                                         WHEN rr.seq = rw.first_seq THEN 'inserted' ELSE 'skipped' END AS status
       FROM rr LEFT JOIN rw ON rr.person_id = rw.person_id AND rr.role = rw.role)
SELECT seq, 'person' AS step, person_id, pstatus AS status FROM ps
UNION ALL SELECT seq, 'role', person_id, status FROM rs
UNION ALL SELECT seq, 'role', person_id, 'error' FROM s WHERE role IS NULL OR role NOT IN ('employee', 'customer')),
added AS (SELECT r.person_id, s.role FROM registered r JOIN (SELECT DISTINCT seq, role FROM signup) s ON r.seq = s.seq
          WHERE r.step = 'role' AND r.status = 'inserted'),
guests AS (SELECT person_id FROM gu_ok UNION SELECT person_id FROM added WHERE role = 'customer'),
staffs AS (SELECT person_id FROM st_ok UNION SELECT person_id FROM added WHERE role = 'employee'),
bookings AS (
WITH RECURSIVE
guest AS (SELECT person_id FROM guests), dining_table AS (SELECT table_id FROM dt_ok), lounge AS (SELECT lounge_id FROM lo_ok),
m AS (SELECT DISTINCT ON (seq) * FROM reservation),
v AS (SELECT m.*,
             CASE WHEN (table_id IS NULL) = (lounge_id IS NULL) THEN 'venue'
                  WHEN (customer_id IS NOT NULL AND customer_id NOT IN (SELECT person_id FROM guest))
                    OR (table_id IS NOT NULL AND table_id NOT IN (SELECT table_id FROM dining_table))
                    OR (lounge_id IS NOT NULL AND lounge_id NOT IN (SELECT lounge_id FROM lounge)) THEN 'fk'
             END AS r0
      FROM m),
p AS (SELECT *, CASE WHEN r0 IS NULL AND seq > min(CASE WHEN r0 IS NULL THEN seq END) OVER (PARTITION BY reservation_id)
                     THEN 'pk' ELSE r0 END AS rule0
      FROM v),
c AS (SELECT seq, CASE WHEN table_id IS NOT NULL THEN 'table' ELSE 'lounge' END AS kind,
             coalesce(table_id, lounge_id) AS vid, date_time AS s,
             CASE WHEN duration >= 0 THEN date_time + duration * INTERVAL 1 MINUTE END AS e,
             row_number() OVER (PARTITION BY CASE WHEN table_id IS NOT NULL THEN 'table' ELSE 'lounge' END,
                                             coalesce(table_id, lounge_id) ORDER BY seq) AS n
      FROM p WHERE rule0 IS NULL),
f(kind, vid, n, seq, ok, acc) AS (
  SELECT kind, vid, n, seq, true,
         CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN [struct_pack(s := s, e := e)]
              ELSE CAST([] AS STRUCT(s TIMESTAMP, e TIMESTAMP)[]) END
  FROM c WHERE n = 1
  UNION ALL
  SELECT kind, vid, n, seq, ok2,
         CASE WHEN ok2 AND s IS NOT NULL AND e IS NOT NULL THEN list_append(acc, struct_pack(s := s, e := e)) ELSE acc END
  FROM (SELECT c.kind, c.vid, c.n, c.seq, c.s, c.e, f.acc,
               (c.s IS NULL OR NOT coalesce(list_bool_or(list_transform(f.acc, lambda x: x.s <= c.s AND c.s <= x.e)), false)) AS ok2
        FROM f JOIN c ON c.kind = f.kind AND c.vid = f.vid AND c.n = f.n + 1)
),
decided AS (
  SELECT p.*, CASE WHEN p.rule0 IS NULL AND NOT f.ok THEN 'conflict' ELSE p.rule0 END AS rule,
         CASE WHEN p.table_id IS NOT NULL AND p.lounge_id IS NULL THEN 'table'
              WHEN p.lounge_id IS NOT NULL AND p.table_id IS NULL THEN 'lounge' END AS venue_kind,
         coalesce(p.table_id, p.lounge_id) AS venue_id
  FROM p LEFT JOIN f ON p.seq = f.seq)
SELECT table_id, lounge_id FROM decided WHERE rule IS NULL),
orders AS (
WITH tab AS (SELECT tab_id FROM tb_ok), staff AS (SELECT person_id FROM staffs),
m AS (SELECT DISTINCT ON (seq) * FROM tab_order),
n AS (SELECT m.*, CASE WHEN order_id IS NULL
                       THEN row_number() OVER (PARTITION BY order_id IS NULL ORDER BY seq) END AS new_id
      FROM m),
o AS (SELECT seq, coalesce(order_id, new_id) AS order_id, tab_id, employee_id FROM n),
c AS (SELECT o.*, CASE WHEN tab_id IS NULL THEN 'not_null'
                       WHEN tab_id NOT IN (SELECT tab_id FROM tab)
                         OR (employee_id IS NOT NULL AND employee_id NOT IN (SELECT person_id FROM staff)) THEN 'fk'
                  END AS r0
      FROM o),
p AS (SELECT *, CASE WHEN r0 IS NULL AND seq > min(CASE WHEN r0 IS NULL THEN seq END) OVER (PARTITION BY order_id)
                     THEN 'pk' ELSE r0 END AS rule
      FROM c)
SELECT seq, order_id, tab_id FROM p WHERE rule IS NULL),
totals AS (
WITH tab_order AS (SELECT * FROM orders), product AS (SELECT * FROM pr_ok), tab AS (SELECT * FROM tb_ok),
o AS (SELECT DISTINCT ON (seq) * FROM tab_order),
ot AS (SELECT order_id, tab_id FROM (SELECT order_id, tab_id, row_number() OVER (PARTITION BY order_id ORDER BY seq) AS rn
                                     FROM o WHERE order_id IS NOT NULL) WHERE rn = 1),
i AS (SELECT DISTINCT ON (seq) * FROM order_item),
c AS (SELECT i.*, ot.tab_id, p.price,
             CASE WHEN i.quantity IS NULL THEN 'not_null'
                  WHEN ot.order_id IS NULL OR p.product_id IS NULL THEN 'fk' END AS r0
      FROM i LEFT JOIN ot ON i.order_id = ot.order_id LEFT JOIN product p ON i.product_id = p.product_id),
k AS (SELECT *, CASE WHEN r0 IS NULL AND seq > min(CASE WHEN r0 IS NULL THEN seq END) OVER (PARTITION BY order_id, product_id)
                     THEN 'pk' ELSE r0 END AS rule
      FROM c),
d AS (SELECT tab_id, sum(quantity * price) AS delta, count(*) AS n, bool_or(price IS NULL) AS unpriced
      FROM k WHERE rule IS NULL AND tab_id IS NOT NULL GROUP BY tab_id)
SELECT t.tab_id, t.table_id, t.lounge_id,
       CAST(CASE WHEN d.unpriced THEN NULL ELSE t.total_sum + coalesce(d.delta, 0) END AS DECIMAL(18,2)) AS total_sum,
       CAST(coalesce(d.n, 0) AS BIGINT) AS lines_accepted
FROM tab t LEFT JOIN d ON t.tab_id = d.tab_id),
venue AS (SELECT 'table' AS venue_kind, table_id AS venue_id FROM dt_ok UNION ALL SELECT 'lounge', lounge_id FROM lo_ok),
b AS (SELECT table_id, lounge_id, count(*) AS n FROM bookings GROUP BY ALL),
left_over AS (SELECT tab_id, count(*) AS n FROM orders WHERE tab_id NOT IN (SELECT tab_id FROM settlement) GROUP BY tab_id),
t AS (SELECT table_id, lounge_id, count(*) AS tabs, sum(left_over.n) AS orders, sum(total_sum) AS total_sum
      FROM totals LEFT JOIN left_over ON totals.tab_id = left_over.tab_id GROUP BY ALL)
SELECT venue_kind, venue_id, CAST(coalesce(b.n, 0) AS BIGINT) AS bookings, CAST(coalesce(t.tabs, 0) AS BIGINT) AS tabs,
       CAST(coalesce(t.orders, 0) AS BIGINT) AS orders, CAST(t.total_sum AS DECIMAL(18,2)) AS total_sum
FROM venue
LEFT JOIN b ON venue_id = CASE venue_kind WHEN 'table' THEN b.table_id ELSE b.lounge_id END
LEFT JOIN t ON venue_id = CASE venue_kind WHEN 'table' THEN t.table_id ELSE t.lounge_id END

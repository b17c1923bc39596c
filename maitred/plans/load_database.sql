-- Rejected rows per table and first broken rule when loading the ten tables (parents first).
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
pr1 AS (SELECT nullif(product_id, '') AS product_id, nullif(name, '') AS name, row_number() OVER () AS pos FROM product),
pr2 AS (SELECT *, CASE WHEN length(product_id) > 9 OR length(name) > 20 THEN 'bounds' END AS r FROM pr1),
pr AS (SELECT *, CASE WHEN r IS NULL AND (product_id IS NULL OR pos > min(CASE WHEN r IS NULL THEN pos END) OVER (PARTITION BY product_id))
                      THEN 'pk' ELSE r END AS rule FROM pr2),
pr_ok AS (SELECT product_id FROM pr WHERE rule IS NULL),
tb1 AS (SELECT tab_id, table_id, lounge_id, row_number() OVER () AS pos FROM tab),
tb2 AS (SELECT *, CASE WHEN (table_id IS NULL) = (lounge_id IS NULL) THEN 'venue'
                       WHEN (table_id IS NOT NULL AND table_id NOT IN (SELECT table_id FROM dt_ok))
                         OR (lounge_id IS NOT NULL AND lounge_id NOT IN (SELECT lounge_id FROM lo_ok)) THEN 'fk' END AS r FROM tb1),
tb AS (SELECT *, CASE WHEN r IS NULL AND (tab_id IS NULL OR pos > min(CASE WHEN r IS NULL THEN pos END) OVER (PARTITION BY tab_id))
                      THEN 'pk' ELSE r END AS rule FROM tb2),
tb_ok AS (SELECT tab_id FROM tb WHERE rule IS NULL),
to1 AS (SELECT seq, order_id, tab_id, nullif(employee_id, '') AS employee_id FROM (SELECT DISTINCT ON (seq) * FROM tab_order)),
to2 AS (SELECT *, CASE WHEN tab_id IS NULL THEN 'not_null'
                       WHEN tab_id NOT IN (SELECT tab_id FROM tb_ok)
                         OR (employee_id IS NOT NULL AND employee_id NOT IN (SELECT person_id FROM st_ok)) THEN 'fk' END AS r FROM to1),
tor AS (SELECT *, CASE WHEN r IS NULL AND order_id IS NOT NULL
                        AND seq > min(CASE WHEN r IS NULL THEN seq END) OVER (PARTITION BY order_id)
                       THEN 'pk' ELSE r END AS rule FROM to2),
to_ok AS (SELECT order_id FROM tor WHERE rule IS NULL AND order_id IS NOT NULL),
oi1 AS (SELECT seq, order_id, nullif(product_id, '') AS product_id, quantity FROM (SELECT DISTINCT ON (seq) * FROM order_item)),
oi2 AS (SELECT *, CASE WHEN quantity IS NULL THEN 'not_null'
                       WHEN length(product_id) > 50 THEN 'bounds'
                       WHEN (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM to_ok))
                         OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM pr_ok)) THEN 'fk' END AS r FROM oi1),
oi AS (SELECT *, CASE WHEN r IS NULL AND (order_id IS NULL OR product_id IS NULL
                        OR seq > min(CASE WHEN r IS NULL THEN seq END) OVER (PARTITION BY order_id, product_id))
                      THEN 'pk' ELSE r END AS rule FROM oi2),
re1 AS (SELECT seq, reservation_id, nullif(customer_id, '') AS customer_id, table_id, lounge_id
        FROM (SELECT DISTINCT ON (seq) * FROM reservation)),
re2 AS (SELECT *, CASE WHEN (table_id IS NULL) = (lounge_id IS NULL) THEN 'venue'
                       WHEN (customer_id IS NOT NULL AND customer_id NOT IN (SELECT person_id FROM gu_ok))
                         OR (table_id IS NOT NULL AND table_id NOT IN (SELECT table_id FROM dt_ok))
                         OR (lounge_id IS NOT NULL AND lounge_id NOT IN (SELECT lounge_id FROM lo_ok)) THEN 'fk' END AS r FROM re1),
re AS (SELECT *, CASE WHEN r IS NULL AND (reservation_id IS NULL
                        OR seq > min(CASE WHEN r IS NULL THEN seq END) OVER (PARTITION BY reservation_id))
                      THEN 'pk' ELSE r END AS rule FROM re2),
allr AS (SELECT 'person' AS table_name, rule FROM pe UNION ALL SELECT 'guest', rule FROM gu
         UNION ALL SELECT 'staff', rule FROM st UNION ALL SELECT 'dining_table', rule FROM dt
         UNION ALL SELECT 'lounge', rule FROM lo UNION ALL SELECT 'product', rule FROM pr
         UNION ALL SELECT 'tab', rule FROM tb UNION ALL SELECT 'tab_order', rule FROM tor
         UNION ALL SELECT 'order_item', rule FROM oi UNION ALL SELECT 'reservation', rule FROM re)
SELECT table_name, rule, CAST(count(*) AS BIGINT) AS rejected_rows
FROM allr WHERE rule IS NOT NULL GROUP BY table_name, rule

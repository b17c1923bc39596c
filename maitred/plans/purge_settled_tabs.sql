-- Orders and order lines removed per settled tab.
WITH s AS (SELECT DISTINCT tab_id FROM settlement),
d AS (SELECT o.tab_id, o.order_id FROM tab_order o JOIN s ON o.tab_id = s.tab_id),
oc AS (SELECT tab_id, count(*) AS n FROM d GROUP BY tab_id),
di AS (SELECT DISTINCT tab_id, order_id FROM d WHERE order_id IS NOT NULL),
ic AS (SELECT di.tab_id, count(*) AS n FROM order_item i JOIN di ON i.order_id = di.order_id GROUP BY di.tab_id)
SELECT s.tab_id, s.tab_id IN (SELECT tab_id FROM tab) AS known,
       CAST(coalesce(oc.n, 0) AS BIGINT) AS orders_purged, CAST(coalesce(ic.n, 0) AS BIGINT) AS items_purged
FROM s LEFT JOIN oc ON s.tab_id = oc.tab_id LEFT JOIN ic ON s.tab_id = ic.tab_id

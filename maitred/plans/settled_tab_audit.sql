-- Settled tabs: stored total next to the bill at current prices.
WITH s AS (SELECT tab_id, max(settled_at) AS settled_at FROM settlement GROUP BY tab_id),
o AS (SELECT DISTINCT ON (seq) * FROM tab_order),
i AS (SELECT DISTINCT ON (seq) * FROM order_item),
oc AS (SELECT tab_id, count(*) AS n FROM o WHERE order_id IS NOT NULL GROUP BY tab_id),
bt AS (SELECT o.tab_id, sum(i.quantity * p.price) AS bill
       FROM o JOIN i ON o.order_id = i.order_id JOIN product p ON i.product_id = p.product_id
       GROUP BY o.tab_id)
SELECT s.tab_id, s.settled_at, t.tab_id IS NOT NULL AS known, t.total_sum AS stored_total,
       CAST(bt.bill AS DECIMAL(18,2)) AS bill_total, CAST(coalesce(oc.n, 0) AS BIGINT) AS orders,
       CAST(t.total_sum - bt.bill AS DECIMAL(18,2)) AS difference
FROM s LEFT JOIN tab t ON s.tab_id = t.tab_id LEFT JOIN oc ON s.tab_id = oc.tab_id
       LEFT JOIN bt ON s.tab_id = bt.tab_id

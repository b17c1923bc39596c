-- Existing ids one edit away from each reference that matches no row, by trying every pair.
WITH refs AS (
    SELECT 'guest.person_id' AS reference, person_id AS v FROM guest
    UNION ALL SELECT 'staff.person_id', person_id FROM staff
    UNION ALL SELECT 'reservation.customer_id', customer_id FROM reservation
    UNION ALL SELECT 'tab_order.employee_id', employee_id FROM tab_order
    UNION ALL SELECT 'order_item.product_id', product_id FROM order_item
), ids AS (
    SELECT 'guest.person_id' AS reference, person_id AS c FROM person
    UNION SELECT 'staff.person_id', person_id FROM person
    UNION SELECT 'reservation.customer_id', person_id FROM guest
    UNION SELECT 'tab_order.employee_id', person_id FROM staff
    UNION SELECT 'order_item.product_id', product_id FROM product
), broken AS (
    SELECT reference, v, count(*) AS row_count FROM refs
    WHERE v IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM ids WHERE ids.reference = refs.reference AND ids.c = refs.v)
    GROUP BY reference, v
), pairs AS (
    SELECT b.reference, v, c, row_count FROM broken b JOIN ids i ON b.reference = i.reference
    WHERE c IS NOT NULL AND abs(length(v) - length(c)) <= 1 AND len(list_filter(
        range(1, greatest(length(v), length(c)) + 1), lambda i:
            left(v, i - 1) = left(c, i - 1) AND (
                substr(v, i + 1) = substr(c, i)
                OR substr(v, i) = substr(c, i + 1)
                OR (length(v) = length(c) AND substr(v, i + 1) = substr(c, i + 1))
                OR (i < length(v) AND substr(v, i, 1) = substr(c, i + 1, 1)
                    AND substr(v, i + 1, 1) = substr(c, i, 1)
                    AND substr(v, i + 2) = substr(c, i + 2))))) > 0
)
SELECT reference, v AS missing_value, c AS candidate,
       CAST(count(*) OVER (PARTITION BY reference, v) AS BIGINT) AS candidates,
       CAST(row_count AS BIGINT) AS row_count
FROM pairs

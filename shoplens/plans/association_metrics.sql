-- Association metrics of active product pairs over fulfilled orders since 2025-08-17 (six months before 2026-02-17), pairs in at least 5 baskets.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers
    ) WHERE rn = 1
),
baskets AS (
    SELECT order_id FROM cur
    WHERE lower(trim(order_status)) IN ('shipped', 'delivered') AND order_date >= TIMESTAMP '2025-08-17 00:00:00'
),
nb AS (SELECT count(*)::HUGEINT AS n FROM baskets),
items AS (
    SELECT DISTINCT i.order_id, i.product_id
    FROM order_items i JOIN baskets USING (order_id) JOIN products p USING (product_id)
    WHERE p.is_active
),
counts AS (SELECT product_id, count(*)::HUGEINT AS k FROM items GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS pa, b.product_id AS pb, count(*)::HUGEINT AS c
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2 HAVING count(*) >= 5
),
price AS (
    SELECT product_id, sum((unit_price * 100)::HUGEINT) AS pc, count(unit_price) AS pn
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY product_id
),
m AS (
    SELECT pairs.*, ca.k AS an, cb.k AS bn, nb.n,
           (2 * c * 10000 + nb.n) // (2 * nb.n) AS support_u,
           (2 * c * 10000 + ca.k) // (2 * ca.k) AS conf_ab_u,
           (2 * c * 10000 + cb.k) // (2 * cb.k) AS conf_ba_u,
           (2 * c * nb.n * 10000 + ca.k * cb.k) // (2 * ca.k * cb.k) AS lift_u,
           price.pc, price.pn
    FROM pairs JOIN counts ca ON ca.product_id = pa JOIN counts cb ON cb.product_id = pb CROSS JOIN nb
    LEFT JOIN price ON price.product_id = pb
)
SELECT pa AS product_a_id, pb AS product_b_id, c::BIGINT AS times_purchased_together,
       an::BIGINT AS product_a_individual_orders, bn::BIGINT AS product_b_individual_orders,
       (support_u::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS support_pct,
       (conf_ab_u::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS confidence_pct_a_to_b,
       (conf_ba_u::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS confidence_pct_b_to_a,
       (lift_u::DECIMAL(38,0) * 0.0001)::DECIMAL(14,4) AS lift_score
FROM m

-- Five products for each active customer by association rules at 2026-02-17 00:00:00.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers
    ) WHERE rn = 1 AND lower(trim(order_status)) IN ('shipped', 'delivered')
),
baskets AS (SELECT order_id FROM cur WHERE order_date >= TIMESTAMP '2025-08-17 00:00:00'),
nb AS (SELECT count(*)::HUGEINT AS n FROM baskets),
items AS (
    SELECT DISTINCT i.order_id, i.product_id
    FROM order_items i JOIN baskets USING (order_id) JOIN products p USING (product_id) WHERE p.is_active
),
counts AS (SELECT product_id, count(*)::HUGEINT AS k FROM items GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS source, b.product_id AS target, count(*)::HUGEINT AS c
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id != b.product_id
    GROUP BY 1, 2 HAVING count(*) >= 5
),
rules AS (
    SELECT source, target, (2 * c * 10000 + s.k) // (2 * s.k) AS conf, (2 * c * n * 10000 + s.k * g.k) // (2 * s.k * g.k) AS lift
    FROM pairs JOIN counts s ON s.product_id = source JOIN counts g ON g.product_id = target CROSS JOIN nb
),
bought AS (
    SELECT DISTINCT customer_id, product_id FROM cur JOIN order_items USING (order_id) JOIN customers USING (customer_id) WHERE is_active
),
best AS (
    SELECT b.customer_id, r.target, r.source, r.conf, r.lift
    FROM bought b JOIN rules r ON r.source = b.product_id AND r.lift > 10000
    WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.customer_id = b.customer_id AND o.product_id = r.target)
    QUALIFY row_number() OVER (PARTITION BY b.customer_id, r.target ORDER BY conf DESC, lift DESC, source) = 1
)
SELECT customer_id, row_number() OVER w::INT AS recommendation_rank, target AS product_id, source AS because_of_product_id,
       (conf::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS confidence_pct, (lift::DECIMAL(38,0) * 0.0001)::DECIMAL(14,4) AS lift_score
FROM best
WINDOW w AS (PARTITION BY customer_id ORDER BY conf DESC, lift DESC, target)
QUALIFY recommendation_rank <= 5

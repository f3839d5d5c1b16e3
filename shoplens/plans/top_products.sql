-- Best-selling product name per category over fulfilled orders since 2025-02-17.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers
    ) WHERE rn = 1
),
lines AS (
    SELECT DISTINCT i.* FROM order_items i JOIN cur o USING (order_id)
    WHERE lower(trim(o.order_status)) IN ('shipped', 'delivered') AND o.order_date >= TIMESTAMP '2025-02-17 00:00:00'
),
r AS (
    SELECT p.category, p.product_name,
           sum(coalesce((l.line_total * 100)::HUGEINT * 10000,
                        l.quantity::HUGEINT * (l.unit_price * 100)::HUGEINT * (10000 - (coalesce(l.discount, 0) * 100)::HUGEINT))) AS v6
    FROM lines l JOIN products p USING (product_id)
    GROUP BY p.category, p.product_name
)
SELECT category, product_rank::INTEGER AS product_rank, product_name AS top_product,
       ((sign(v6) * ((2 * abs(v6) + 10000) // 20000))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS top_product_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY v6 DESC, product_name) AS product_rank FROM r)
WHERE product_rank <= 1

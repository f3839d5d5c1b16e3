-- Revenue, orders, buyers and line-weighted mean order total per month and
-- category over fulfilled orders since 2024-08-17.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers
    ) WHERE rn = 1
),
lines AS (
    SELECT DISTINCT i.*, o.order_date, o.customer_id, o.total_amount
    FROM order_items i JOIN cur o USING (order_id)
    WHERE lower(trim(o.order_status)) IN ('shipped', 'delivered') AND o.order_date >= TIMESTAMP '2024-08-17 00:00:00'
),
g AS (
    SELECT date_trunc('month', l.order_date)::DATE AS month, p.category,
           sum(coalesce((l.line_total * 100)::HUGEINT * 10000,
                        l.quantity::HUGEINT * (l.unit_price * 100)::HUGEINT * (10000 - (coalesce(l.discount, 0) * 100)::HUGEINT))) AS v6,
           count(DISTINCT l.order_id) AS order_count, count(DISTINCT l.customer_id) AS unique_customers,
           sum((l.total_amount * 100)::HUGEINT) AS t_c, count(l.total_amount) AS t_n
    FROM lines l JOIN products p USING (product_id)
    GROUP BY 1, 2
)
SELECT month, category,
       ((sign(v6) * ((2 * abs(v6) + 10000) // 20000))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS revenue,
       order_count::BIGINT AS order_count, unique_customers::BIGINT AS unique_customers,
       (CASE WHEN t_n > 0 THEN sign(t_c) * ((2 * abs(t_c) + t_n) // (2 * t_n)) END::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS avg_order_value
FROM g

-- Twelve-month supplier sales (orders since 2025-02-17, any status) per active supplier.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers
    ) WHERE rn = 1
),
lines AS (
    SELECT DISTINCT i.*, o.order_status FROM order_items i JOIN cur o USING (order_id)
    WHERE o.order_date >= TIMESTAMP '2025-02-17 00:00:00'
),
x AS (
    SELECT p.supplier_id, l.*,
           coalesce((l.line_total * 100)::HUGEINT * 10000,
                    l.quantity::HUGEINT * (l.unit_price * 100)::HUGEINT * (10000 - (coalesce(l.discount, 0) * 100)::HUGEINT)) AS v6
    FROM lines l JOIN products p USING (product_id)
),
s AS (
    SELECT supplier_id, count(DISTINCT order_id) AS total_orders, sum(quantity) AS units, sum(v6) AS v6, count(*) AS nl,
           count(DISTINCT order_id) FILTER (WHERE lower(trim(order_status)) IN ('cancelled', 'returned')) AS bad
    FROM x GROUP BY supplier_id
),
c AS (
    SELECT supplier_id, count(*) AS product_count, count(*) FILTER (WHERE is_active) AS active_product_count
    FROM products GROUP BY supplier_id
)
SELECT sp.supplier_id, coalesce(product_count, 0)::BIGINT AS product_count,
       coalesce(active_product_count, 0)::BIGINT AS active_product_count,
       coalesce(total_orders, 0)::BIGINT AS total_orders, coalesce(units, 0)::BIGINT AS total_units_sold,
       ((sign(coalesce(v6, 0)) * ((2 * abs(coalesce(v6, 0)) + 10000) // 20000))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS total_revenue,
       (CASE WHEN nl > 0 THEN sign(v6) * ((2 * abs(v6) + 10000 * nl) // (20000 * nl)) END::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS avg_line_item_value,
       coalesce(bad, 0)::BIGINT AS problematic_orders
FROM suppliers sp LEFT JOIN c USING (supplier_id) LEFT JOIN s USING (supplier_id)
WHERE sp.is_active

-- Sales velocity per active product at 2026-02-17 (Shipped, Delivered or Processing orders).
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers
    ) WHERE rn = 1
),
lines AS (
    SELECT DISTINCT i.*, o.order_date FROM order_items i JOIN cur o USING (order_id)
    WHERE lower(trim(o.order_status)) IN ('shipped', 'delivered', 'processing')
),
v AS (
    SELECT product_id,
           coalesce(sum(quantity) FILTER (WHERE order_date >= TIMESTAMP '2026-01-18 00:00:00'), 0) AS q30,
           coalesce(sum(quantity) FILTER (WHERE order_date >= TIMESTAMP '2025-12-19 00:00:00'), 0) AS q60,
           coalesce(sum(quantity) FILTER (WHERE order_date >= TIMESTAMP '2025-11-19 00:00:00'), 0) AS q90,
           count(DISTINCT order_id) FILTER (WHERE order_date >= TIMESTAMP '2026-01-18 00:00:00') AS o30
    FROM lines GROUP BY product_id
),
price AS (
    SELECT product_id, sum((unit_price * 100)::HUGEINT) AS pc, count(unit_price) AS pn
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY product_id
),
j AS (
    SELECT p.product_id, coalesce(q30, 0)::HUGEINT AS q30, coalesce(q60, 0)::HUGEINT AS q60,
           coalesce(q90, 0)::HUGEINT AS q90, coalesce(o30, 0) AS o30, pc, pn
    FROM products p LEFT JOIN v USING (product_id) LEFT JOIN price USING (product_id)
    WHERE p.is_active
)
SELECT product_id, q30::BIGINT AS qty_last_30_days, q60::BIGINT AS qty_last_60_days, q90::BIGINT AS qty_last_90_days,
       o30::BIGINT AS orders_last_30_days,
       ((sign(q30) * ((2 * abs(q30) * 100 + 30) // 60))::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS daily_sales_rate_30d,
       ((sign(30 * q30 + 9 * q60 + 4 * q90) * ((2 * abs(30 * q30 + 9 * q60 + 4 * q90) * 100 + 1800) // 3600))::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS weighted_daily_sales_rate,
       (CASE WHEN pn > 0 THEN sign(pc) * ((2 * abs(pc) * 10000 + pn) // (2 * pn)) END::DECIMAL(38,0) * 0.000001)::DECIMAL(18,6) AS avg_selling_price
FROM j

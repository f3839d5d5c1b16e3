-- Price context per active product at 2026-02-17.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers
    ) WHERE rn = 1
),
recent AS (
    SELECT product_id, count(*) AS k
    FROM (SELECT DISTINCT i.* FROM order_items i JOIN cur o USING (order_id)
          WHERE lower(trim(o.order_status)) IN ('shipped', 'delivered') AND o.order_date >= TIMESTAMP '2026-01-18 00:00:00')
    GROUP BY product_id
),
p AS (
    SELECT *, (current_price * 100)::HUGEINT AS cc, (cost_price * 100)::HUGEINT AS kc,
           sum((current_price * 100)::HUGEINT) OVER (PARTITION BY category) AS cat_s,
           count(current_price) OVER (PARTITION BY category) AS cat_n
    FROM products WHERE is_active
)
SELECT product_id, product_name, category, sub_category, current_price, cost_price,
       (CASE WHEN cc <> 0 THEN sign(cc - kc) * sign(cc) * ((2 * abs(cc - kc) * 10000 + abs(cc)) // (2 * abs(cc))) END
        ::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS current_margin_pct,
       (CASE WHEN cat_n > 0 THEN sign(cat_s) * ((2 * abs(cat_s) + cat_n) // (2 * cat_n)) END::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS category_avg_price,
       coalesce(k, 0)::BIGINT AS recent_lines_30d
FROM p LEFT JOIN recent USING (product_id)

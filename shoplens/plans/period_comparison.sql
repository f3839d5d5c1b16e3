-- Period comparison at 2026-02-17 (m = 2026-02-01): current year from 2025-02-01,
-- prior year [2024-02-01, 2025-02-01), current month from 2026-02-01.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers
    ) WHERE rn = 1
),
lines AS (
    SELECT DISTINCT i.*, o.order_date, o.shipping_country
    FROM order_items i JOIN cur o USING (order_id)
    WHERE lower(trim(o.order_status)) IN ('shipped', 'delivered') AND o.order_date >= TIMESTAMP '2024-02-01 00:00:00'
),
x AS (
    SELECT l.*, p.category, p.sub_category,
           coalesce((l.line_total * 100)::HUGEINT * 10000,
                    l.quantity::HUGEINT * (l.unit_price * 100)::HUGEINT * (10000 - (coalesce(l.discount, 0) * 100)::HUGEINT)) AS v6
    FROM lines l JOIN products p USING (product_id)
),
g AS (
    SELECT category, sub_category, shipping_country,
           coalesce(sum(CASE WHEN order_date >= TIMESTAMP '2025-02-01 00:00:00' THEN v6 END), 0) AS cur6,
           coalesce(sum(CASE WHEN order_date >= TIMESTAMP '2025-02-01 00:00:00' THEN quantity END), 0) AS cur_units,
           count(DISTINCT CASE WHEN order_date >= TIMESTAMP '2025-02-01 00:00:00' THEN order_id END) AS cur_orders,
           coalesce(sum(CASE WHEN order_date < TIMESTAMP '2025-02-01 00:00:00' THEN v6 END), 0) AS prior6,
           coalesce(sum(CASE WHEN order_date < TIMESTAMP '2025-02-01 00:00:00' THEN quantity END), 0) AS prior_units,
           coalesce(sum(CASE WHEN order_date >= TIMESTAMP '2026-02-01 00:00:00' THEN v6 END), 0) AS month6
    FROM x GROUP BY category, sub_category, shipping_country
),
w AS (
    SELECT *, sum(cur6) OVER (PARTITION BY category) AS cat6,
           rank() OVER (ORDER BY cur6 DESC) AS revenue_rank,
           dense_rank() OVER (PARTITION BY category ORDER BY cur6 DESC) AS category_rank
    FROM g
)
SELECT category, sub_category, shipping_country,
       ((sign(cur6) * ((2 * abs(cur6) + 10000) // 20000))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS current_year_revenue,
       cur_units::BIGINT AS current_year_units, cur_orders::BIGINT AS current_year_orders,
       ((sign(prior6) * ((2 * abs(prior6) + 10000) // 20000))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS prior_year_revenue,
       prior_units::BIGINT AS prior_year_units,
       ((sign(month6) * ((2 * abs(month6) + 10000) // 20000))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS current_month_revenue,
       (CASE WHEN prior6 > 0 THEN sign(cur6 - prior6) * ((2 * abs(cur6 - prior6) * 10000 + prior6) // (2 * prior6)) END
        ::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS yoy_revenue_growth_pct,
       (CASE WHEN prior_units > 0 THEN sign(cur_units - prior_units) * ((2 * abs(cur_units - prior_units)::HUGEINT * 10000 + prior_units) // (2 * prior_units)) END
        ::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS yoy_units_growth_pct,
       (CASE WHEN cat6 <> 0 THEN sign(cur6) * sign(cat6) * ((2 * abs(cur6) * 10000 + abs(cat6)) // (2 * abs(cat6))) END
        ::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS category_market_share_pct,
       revenue_rank::INTEGER AS revenue_rank, category_rank::INTEGER AS category_rank
FROM w

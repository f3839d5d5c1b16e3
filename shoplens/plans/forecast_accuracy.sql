-- Forecasts of the revenue report at 2026-02-17 00:00:00 against the month after each.
WITH f AS (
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
        SELECT date_trunc('month', l.order_date)::DATE AS m, p.category,
               sum(coalesce((l.line_total * 100)::HUGEINT * 10000,
                            l.quantity::HUGEINT * (l.unit_price * 100)::HUGEINT * (10000 - (coalesce(l.discount, 0) * 100)::HUGEINT))) AS v,
               count(DISTINCT l.order_id) AS order_count, count(DISTINCT l.customer_id) AS unique_customers,
               sum((l.total_amount * 100)::HUGEINT) AS t_c, count(l.total_amount) AS t_n
        FROM lines l JOIN products p USING (product_id)
        GROUP BY 1, 2
    ),
    w AS (
        SELECT *,
               sum(v) OVER (PARTITION BY category ORDER BY m ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
               count(v) OVER (PARTITION BY category ORDER BY m ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3,
               sum(v) OVER (PARTITION BY category ORDER BY m ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS s6,
               count(v) OVER (PARTITION BY category ORDER BY m ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS n6,
               lag(v, 1) OVER (PARTITION BY category ORDER BY m) AS p1,
               lag(v, 12) OVER (PARTITION BY category ORDER BY m) AS p12
        FROM g
    )
    SELECT strftime(m, '%Y-%m') AS month, category,
           ((sign(v) * ((2 * abs(v) + 10000) // 20000))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS actual_revenue,
           order_count::BIGINT AS order_count, unique_customers::BIGINT AS unique_customers,
           (CASE WHEN t_n > 0 THEN sign(t_c) * ((2 * abs(t_c) + t_n) // (2 * t_n)) END::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS avg_order_value,
           ((sign(s3) * ((2 * abs(s3) + 10000 * n3) // (20000 * n3)))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS moving_avg_3_month,
           ((sign(s6) * ((2 * abs(s6) + 10000 * n6) // (20000 * n6)))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS moving_avg_6_month,
           (CASE WHEN p1 > 0 THEN sign(v - p1) * ((2 * abs(v - p1) * 10000 + p1) // (2 * p1)) END::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS mom_growth_pct,
           (CASE WHEN p12 > 0 THEN sign(v - p12) * ((2 * abs(v - p12) * 10000 + p12) // (2 * p12)) END::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS yoy_growth_pct,
           -- (s3/n3 + 1.2*(v - p1)) in cents = (10*s3 + 12*(v - p1)*n3) / (n3 * 100000) rounded
           (CASE WHEN p1 IS NOT NULL THEN sign(10 * s3 + 12 * (v - p1) * n3)
                 * ((2 * abs(10 * s3 + 12 * (v - p1) * n3) + 100000 * n3) // (200000 * n3)) END
            ::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS forecast_next_month,
           (CASE WHEN s6 <> 0 THEN sign(v * n6) * sign(s6) * ((2 * abs(v * n6) * 100 + abs(s6)) // (2 * abs(s6))) END
            ::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS seasonality_index,
           CASE WHEN p1 > 0 AND (v - p1) * 100 >= 10 * p1 THEN 'Strong Upward'
                WHEN p1 > 0 AND (v - p1) * 100 >= 5 * p1 THEN 'Moderate Upward'
                WHEN p1 > 0 AND (v - p1) * 100 >= -5 * p1 THEN 'Stable'
                WHEN p1 > 0 AND (v - p1) * 100 >= -10 * p1 THEN 'Moderate Downward'
                ELSE 'Strong Downward' END AS trend_direction,
           CASE WHEN s6 <> 0 AND abs(v * n6 - s6) * 10 < 2 * abs(s6) THEN 'High'
                WHEN s6 <> 0 AND abs(v * n6 - s6) * 10 < 4 * abs(s6) THEN 'Medium'
                ELSE 'Low' END AS forecast_confidence
    FROM w
    WHERE m >= DATE '2025-02-17'
),
p AS (
    SELECT a.category, a.forecast_next_month AS forecast, a.actual_revenue AS before, b.actual_revenue AS sold
    FROM f a JOIN f b ON a.category = b.category AND (b.month || '-01')::DATE = (a.month || '-01')::DATE + INTERVAL 1 MONTH
    WHERE a.forecast_next_month IS NOT NULL AND b.month < '2026-02'
)
SELECT category, count(*) AS months_compared, round(sum(forecast - sold)::DECIMAL(38,10) / count(*), 2)::DECIMAL(18,2) AS mean_error,
       avg(100 * abs(forecast - sold)::DOUBLE / sold::DOUBLE) FILTER (sold > 0) AS mape_pct,
       avg(100 * abs(before - sold)::DOUBLE / sold::DOUBLE) FILTER (sold > 0) AS naive_mape_pct
FROM p GROUP BY category

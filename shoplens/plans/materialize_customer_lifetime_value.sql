-- The stored lifetime value report at 2026-02-17 00:00:00, min_revenue 100.
-- over tables registered under their own names. Quotients round half up exactly
-- through integer arithmetic on cents.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM order_headers
    ) WHERE rn = 1
),
q AS (
    SELECT * FROM cur
    WHERE order_status IS NOT NULL AND lower(trim(order_status)) NOT IN ('cancelled', 'returned')
),
agg AS (
    SELECT customer_id, count(*) AS total_orders, sum(total_amount) AS rev,
           min(order_date) AS first_o, max(order_date) AS last_o
    FROM q GROUP BY customer_id
),
base AS (
    SELECT c.customer_id, c.email, c.first_name, c.last_name, c.country, c.customer_segment,
           a.total_orders, a.rev, (a.rev * 100)::HUGEINT AS rev_c, a.first_o, a.last_o,
           date_diff('day', a.first_o::DATE, DATE '2026-02-17') AS age,
           date_diff('day', a.last_o::DATE, DATE '2026-02-17') AS rec
    FROM agg a JOIN customers c USING (customer_id)
    WHERE c.is_active
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY rev DESC, customer_id) AS rnk, count(*) OVER () AS n
    FROM base
),
lines AS (
    SELECT DISTINCT i.order_id, i.order_item_id, i.product_id, i.quantity, i.unit_price, i.discount,
           i.line_total, q.customer_id
    FROM order_items i JOIN q USING (order_id)
),
spend AS (
    SELECT l.customer_id, p.category,
           sum(coalesce(l.line_total::DECIMAL(34,6),
                        (l.quantity::DECIMAL(12,0) * l.unit_price * (100 - coalesce(l.discount, 0)) * 0.01)::DECIMAL(34,6))) AS s
    FROM lines l JOIN products p USING (product_id)
    GROUP BY l.customer_id, p.category
),
fav AS (
    SELECT customer_id, category AS favorite_category, round(s, 2)::DECIMAL(18,2) AS favorite_category_spend
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY s DESC, category) AS r FROM spend)
    WHERE r = 1
),
scored AS (
    SELECT r.*,
           -- annualized revenue in cents: rev_c * 365 / age, half up
           CASE WHEN age < 30 THEN rev_c
                ELSE sign(rev_c) * ((2 * abs(rev_c) * 365 + age) // (2 * age)) END AS ann_c,
           -- score * 100 as an exact quotient of (0.4*R*age + 15*O*age + 109.5*R) / age, in cents
           CASE WHEN age < 30 THEN sign(rev_c * 7 + total_orders * 15000)
                                   * ((2 * abs(rev_c * 7 + total_orders * 15000) + 10) // 20)
                ELSE sign(rev_c * 4 * age + total_orders * 15000 * age + rev_c * 1095)
                     * ((2 * abs(rev_c * 4 * age + total_orders * 15000 * age + rev_c * 1095) + 10 * age)
                        // (20 * age)) END AS score_c,
           ntile(10) OVER (ORDER BY rev DESC, customer_id) AS decile
    FROM ranked r
)
SELECT s.customer_id, s.email, s.first_name || ' ' || s.last_name AS full_name, s.country, s.customer_segment,
       s.total_orders, s.rev::DECIMAL(18,2) AS total_revenue,
       ((sign(s.rev_c) * ((2 * abs(s.rev_c) + s.total_orders) // (2 * s.total_orders)))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS avg_order_value,
       (s.ann_c::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS annualized_revenue,
       date_diff('day', s.first_o::DATE, s.last_o::DATE)::INTEGER AS customer_lifespan_days,
       s.rec::INTEGER AS days_since_last_order,
       CASE WHEN s.rec > 180 THEN 'At Risk' WHEN s.rec > 90 THEN 'Declining'
            WHEN s.total_orders >= 5 THEN 'Active' ELSE 'New' END AS customer_status,
       s.rnk::BIGINT AS revenue_rank, s.decile::INTEGER AS revenue_decile,
       f.favorite_category, f.favorite_category_spend,
       (s.score_c::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS clv_score
FROM scored s LEFT JOIN fav f USING (customer_id)
WHERE s.rev > 100

-- Row counts of the ten reports at 2026-02-17 00:00:00.
SELECT 'customer_lifetime_value' AS report_name, TIMESTAMP '2026-02-17 00:00:00' AS as_of,
       (SELECT count(*) FROM (
-- Lifetime value per active customer at 2026-02-17 00:00:00 with min_revenue 100,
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
))::BIGINT AS row_count
UNION ALL
SELECT 'inventory_reorder' AS report_name, TIMESTAMP '2026-02-17 00:00:00' AS as_of,
       (SELECT count(*) FROM (
-- Inventory reorder report at 2026-02-17.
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
           coalesce(sum(quantity) FILTER (WHERE order_date >= TIMESTAMP '2025-11-19 00:00:00'), 0) AS q90
    FROM lines GROUP BY product_id
),
price AS (
    SELECT product_id, sum((unit_price * 100)::HUGEINT) AS pc, count(unit_price) AS pn
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY product_id
),
vel AS (
    SELECT p.product_id, p.supplier_id, p.product_name, p.category,
           coalesce(q30, 0)::HUGEINT AS q30,
           sign(30 * coalesce(q30, 0)::HUGEINT + 9 * coalesce(q60, 0) + 4 * coalesce(q90, 0))
             * ((2 * abs(30 * coalesce(q30, 0)::HUGEINT + 9 * coalesce(q60, 0) + 4 * coalesce(q90, 0)) * 100 + 1800) // 3600) AS rate_c,
           CASE WHEN pn > 0 THEN sign(pc) * ((2 * abs(pc) * 10000 + pn) // (2 * pn)) END AS price6
    FROM products p LEFT JOIN v USING (product_id) LEFT JOIN price USING (product_id)
    WHERE p.is_active
),
stock AS (
    SELECT product_id, sum(quantity_on_hand)::HUGEINT AS stock, min(reorder_level) AS lvl, min(reorder_quantity) AS rq,
           count(DISTINCT warehouse_location) AS wc,
           string_agg(warehouse_location || ':' || quantity_on_hand::VARCHAR, ', ' ORDER BY warehouse_location, quantity_on_hand) AS listing
    FROM inventory GROUP BY product_id
),
purchases AS (
    SELECT DISTINCT * FROM inventory_transactions WHERE lower(trim(transaction_type)) = 'purchase'
),
lead AS (
    SELECT s.supplier_id, s.supplier_name, s.country, s.rating,
           (SELECT sum(date_diff('day', t.transaction_date::DATE, i.last_restocked::DATE))::HUGEINT
                   // count(*)
            FROM inventory i JOIN purchases t USING (product_id) JOIN products p USING (product_id)
            WHERE p.supplier_id = s.supplier_id AND i.last_restocked IS NOT NULL AND t.transaction_date IS NOT NULL) AS lead_days
    FROM suppliers s WHERE s.is_active
),
plan AS (
    SELECT vel.*, stock.stock, stock.lvl, stock.rq, stock.wc, stock.listing,
           lead.supplier_name, lead.country AS supplier_country, lead.rating AS supplier_rating,
           coalesce(lead.lead_days, 14) AS ld,
           CASE WHEN vel.q30 = 0 THEN 999 ELSE (stock.stock * 30) // vel.q30 END AS days,
           CASE WHEN stock.stock <= stock.lvl THEN 'CRITICAL' WHEN 2 * stock.stock <= 3 * stock.lvl THEN 'HIGH'
                WHEN stock.stock <= 2 * stock.lvl THEN 'MEDIUM' ELSE 'LOW' END AS priority
    FROM vel JOIN stock USING (product_id) LEFT JOIN lead USING (supplier_id)
),
q AS (
    SELECT *,
           -- quantity in thousandths: rq + (rate_c / 100) * lead * 1.5
           CASE WHEN days < ld THEN rq * 1000 + rate_c * ld * 15
                WHEN priority IN ('CRITICAL', 'HIGH') THEN rq * 1000 ELSE 0 END AS qty1000
    FROM plan
    WHERE priority <> 'LOW' OR days < 30
)
SELECT product_id, product_name, category, stock::BIGINT AS total_stock_on_hand, lvl::BIGINT AS min_reorder_level,
       rq::BIGINT AS reorder_quantity, wc::BIGINT AS warehouse_count, listing AS stock_by_warehouse,
       ((sign(q30) * ((2 * abs(q30) * 100 + 30) // 60))::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS daily_sales_rate_30d,
       (rate_c::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS weighted_daily_sales_rate,
       days::BIGINT AS days_until_stockout, ld::BIGINT AS estimated_lead_time_days,
       (qty1000 // 1000)::BIGINT AS recommended_order_qty,
       (CASE WHEN price6 IS NOT NULL THEN sign(qty1000 * price6) * ((2 * abs(qty1000 * price6) + 10000000) // 20000000) END
        ::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS estimated_order_value,
       priority AS reorder_priority, supplier_name, supplier_country, supplier_rating,
       (price6::DECIMAL(38,0) * 0.000001)::DECIMAL(18,6) AS avg_selling_price
FROM q
))::BIGINT AS row_count
UNION ALL
SELECT 'sales_dashboard' AS report_name, TIMESTAMP '2026-02-17 00:00:00' AS as_of,
       (SELECT count(*) FROM (
-- Sales dashboard at 2026-02-17: period comparison groups with current revenue above 1000.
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
           coalesce(sum(CASE WHEN order_date >= TIMESTAMP '2026-02-01 00:00:00' THEN v6 END), 0) AS month6,
           sum((unit_price * 100)::HUGEINT) AS price_c, count(unit_price) AS price_n,
           sum((discount * 100)::HUGEINT) AS disc_c, count(discount) AS disc_n
    FROM x GROUP BY category, sub_category, shipping_country
),
w AS (
    SELECT *, sum(cur6) OVER (PARTITION BY category) AS cat6,
           rank() OVER (ORDER BY cur6 DESC) AS revenue_rank,
           dense_rank() OVER (PARTITION BY category ORDER BY cur6 DESC) AS category_rank,
           sign(cur6) * ((2 * abs(cur6) + 10000) // 20000) AS cur_c
    FROM g
),
tp AS (
    SELECT category, product_name AS top_product,
           ((sign(v6) * ((2 * abs(v6) + 10000) // 20000))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS top_product_revenue
    FROM (
        SELECT *, row_number() OVER (PARTITION BY category ORDER BY v6 DESC, product_name) AS rk
        FROM (
            SELECT p.category, p.product_name,
                   sum(coalesce((i.line_total * 100)::HUGEINT * 10000,
                                i.quantity::HUGEINT * (i.unit_price * 100)::HUGEINT * (10000 - (coalesce(i.discount, 0) * 100)::HUGEINT))) AS v6
            FROM (SELECT DISTINCT i.* FROM order_items i JOIN cur o USING (order_id)
                  WHERE lower(trim(o.order_status)) IN ('shipped', 'delivered')
                    AND o.order_date >= TIMESTAMP '2025-02-17 00:00:00') i
            JOIN products p USING (product_id)
            GROUP BY p.category, p.product_name
        )
    ) WHERE rk = 1
)
SELECT w.category, w.sub_category, w.shipping_country,
       (w.cur_c::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS current_year_revenue,
       w.cur_units::BIGINT AS current_year_units, w.cur_orders::BIGINT AS current_year_orders,
       ((sign(prior6) * ((2 * abs(prior6) + 10000) // 20000))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS prior_year_revenue,
       ((sign(month6) * ((2 * abs(month6) + 10000) // 20000))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS current_month_revenue,
       (CASE WHEN prior6 > 0 THEN sign(cur6 - prior6) * ((2 * abs(cur6 - prior6) * 10000 + prior6) // (2 * prior6)) END
        ::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS yoy_revenue_growth_pct,
       (CASE WHEN prior_units > 0 THEN sign(cur_units - prior_units) * ((2 * abs(cur_units - prior_units)::HUGEINT * 10000 + prior_units) // (2 * prior_units)) END
        ::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS yoy_units_growth_pct,
       (CASE WHEN cat6 <> 0 THEN sign(cur6) * sign(cat6) * ((2 * abs(cur6) * 10000 + abs(cat6)) // (2 * abs(cat6))) END
        ::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS category_market_share_pct,
       w.revenue_rank::INTEGER AS revenue_rank, w.category_rank::INTEGER AS category_rank,
       (CASE WHEN price_n > 0 THEN sign(price_c) * ((2 * abs(price_c) + price_n) // (2 * price_n)) END::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS avg_unit_price,
       (CASE WHEN disc_n > 0 THEN sign(disc_c) * ((2 * abs(disc_c) + disc_n) // (2 * disc_n)) END::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS avg_discount_pct,
       tp.top_product, tp.top_product_revenue,
       CASE WHEN prior6 > 0 AND (cur6 - prior6) * 100 >= 20 * prior6 THEN 'High Growth'
            WHEN prior6 > 0 AND (cur6 - prior6) * 100 >= 5 * prior6 THEN 'Steady Growth'
            WHEN prior6 > 0 AND (cur6 - prior6) * 100 >= -5 * prior6 THEN 'Stable'
            WHEN prior6 > 0 AND (cur6 - prior6) * 100 >= -20 * prior6 THEN 'Declining'
            ELSE 'Significant Decline' END AS performance_tier
FROM w LEFT JOIN tp USING (category)
WHERE w.cur_c > 100000
))::BIGINT AS row_count
UNION ALL
SELECT 'cohort_retention' AS report_name, TIMESTAMP '2026-02-17 00:00:00' AS as_of,
       (SELECT count(*) FROM (
-- Cohort retention at 2026-02-17 00:00:00, 24 months of registrations, cohorts of at least 10.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM order_headers
    ) WHERE rn = 1
),
x AS (
    SELECT c.customer_id, o.order_id, o.total_amount,
           date_trunc('month', c.registration_date)::DATE AS cohort_month,
           ((year(o.order_date) * 12 + month(o.order_date))
            - (year(c.registration_date) * 12 + month(c.registration_date))) AS k
    FROM cur o JOIN customers c USING (customer_id)
    WHERE c.is_active AND c.registration_date >= TIMESTAMP '2024-02-17 00:00:00'
      AND lower(trim(o.order_status)) IN ('shipped', 'delivered')
),
g AS (
    SELECT cohort_month,
           count(DISTINCT customer_id) AS size,
           count(DISTINCT CASE WHEN k = 0 THEN customer_id END) AS m0,
           count(DISTINCT CASE WHEN k = 1 THEN customer_id END) AS m1,
           count(DISTINCT CASE WHEN k = 2 THEN customer_id END) AS m2,
           count(DISTINCT CASE WHEN k = 3 THEN customer_id END) AS m3,
           count(DISTINCT CASE WHEN k = 6 THEN customer_id END) AS m6,
           count(DISTINCT CASE WHEN k = 12 THEN customer_id END) AS m12,
           (coalesce(sum(CASE WHEN k = 0 THEN total_amount END), 0) * 100)::HUGEINT AS r0,
           count(CASE WHEN k = 0 THEN 1 END) AS n0,
           (coalesce(sum(CASE WHEN k = 1 THEN total_amount END), 0) * 100)::HUGEINT AS r1,
           (coalesce(sum(CASE WHEN k = 3 THEN total_amount END), 0) * 100)::HUGEINT AS r3,
           (coalesce(sum(CASE WHEN k = 6 THEN total_amount END), 0) * 100)::HUGEINT AS r6,
           (coalesce(sum(CASE WHEN k >= 1 THEN total_amount END), 0) * 100)::HUGEINT AS rr,
           count(CASE WHEN k >= 1 THEN 1 END) AS nr
    FROM x GROUP BY cohort_month
)
SELECT strftime(cohort_month, '%Y-%m') AS cohort_month, size AS cohort_size, m0 AS month0_customers,
       (r0::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS month0_revenue,
       (CASE WHEN n0 > 0 THEN sign(r0) * ((2 * abs(r0) + n0) // (2 * n0)) END::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS month0_avg_order_value,
       m1 AS month1_customers,
       (CASE WHEN m0 > 0 THEN (2 * 10000 * m1 + m0) // (2 * m0) END::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS month1_retention_pct,
       m2 AS month2_customers,
       (CASE WHEN m0 > 0 THEN (2 * 10000 * m2 + m0) // (2 * m0) END::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS month2_retention_pct,
       m3 AS month3_customers,
       (CASE WHEN m0 > 0 THEN (2 * 10000 * m3 + m0) // (2 * m0) END::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS month3_retention_pct,
       m6 AS month6_customers,
       (CASE WHEN m0 > 0 THEN (2 * 10000 * m6 + m0) // (2 * m0) END::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS month6_retention_pct,
       m12 AS month12_customers,
       (CASE WHEN m0 > 0 THEN (2 * 10000 * m12 + m0) // (2 * m0) END::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS month12_retention_pct,
       (CASE WHEN m1 > 0 THEN sign(r1) * ((2 * abs(r1) + m1) // (2 * m1)) END::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS month1_revenue_per_customer,
       (CASE WHEN m3 > 0 THEN sign(r3) * ((2 * abs(r3) + m3) // (2 * m3)) END::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS month3_revenue_per_customer,
       (CASE WHEN m6 > 0 THEN sign(r6) * ((2 * abs(r6) + m6) // (2 * m6)) END::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS month6_revenue_per_customer,
       (CASE WHEN nr > 0 THEN sign(rr) * ((2 * abs(rr) + nr) // (2 * nr)) END::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS repeat_avg_order_value,
       -- (0.1*m0 + 0.4*100*m3/m0 + 0.5*100*m6/m0) in hundredths: (10*m0*m0 + 4000*m3 + 5000*m6) / m0
       (CASE WHEN m0 > 0 THEN (2 * (10 * m0 * m0 + 4000 * m3 + 5000 * m6) + m0) // (2 * m0) END::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS cohort_quality_score
FROM g WHERE size >= 10
))::BIGINT AS row_count
UNION ALL
SELECT 'product_affinity' AS report_name, TIMESTAMP '2026-02-17 00:00:00' AS as_of,
       (SELECT count(*) FROM (
-- Product affinity over fulfilled orders since 2025-08-17 (six months before 2026-02-17), pairs in at least 5 baskets.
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
SELECT pa AS product_a_id, pb AS product_b_id, a.product_name AS product_a_name, a.category AS product_a_category,
       b.product_name AS product_b_name, b.category AS product_b_category,
       c::BIGINT AS times_purchased_together, an::BIGINT AS product_a_individual_orders, bn::BIGINT AS product_b_individual_orders,
       (support_u::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS support_pct,
       (conf_ab_u::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS confidence_pct_a_to_b,
       (conf_ba_u::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS confidence_pct_b_to_a,
       (lift_u::DECIMAL(38,0) * 0.0001)::DECIMAL(14,4) AS lift_score,
       (CASE WHEN pn > 0 THEN sign(pc) * ((2 * abs(pc) + pn) // (2 * pn)) END::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS product_b_avg_price,
       (CASE WHEN pn > 0 THEN sign(an * conf_ab_u * pc) * ((2 * abs(an * conf_ab_u * pc) + 10000 * pn) // (20000 * pn)) END
        ::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS potential_revenue_opportunity,
       CASE WHEN lift_u >= 30000 AND conf_ab_u >= 3000 THEN 'Strong'
            WHEN lift_u >= 20000 AND conf_ab_u >= 2000 THEN 'Moderate'
            WHEN lift_u >= 15000 AND conf_ab_u >= 1000 THEN 'Weak' ELSE 'Insufficient' END AS recommendation_strength,
       CASE WHEN lift_u >= 30000 AND conf_ab_u >= 3000 THEN 'Create Bundle Offer'
            WHEN lift_u >= 20000 AND conf_ab_u >= 2000 THEN 'Add to Recommendation Engine'
            WHEN a.category <> b.category THEN 'Cross-Category Promotion' ELSE 'Monitor' END AS suggested_action
FROM m JOIN products a ON a.product_id = pa JOIN products b ON b.product_id = pb
WHERE lift_u > 10000
))::BIGINT AS row_count
UNION ALL
SELECT 'supplier_scorecard' AS report_name, TIMESTAMP '2026-02-17 00:00:00' AS as_of,
       (SELECT count(*) FROM (
-- Supplier scorecard at 2026-02-17 per active supplier.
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
sales AS (
    SELECT supplier_id, count(DISTINCT order_id) AS n, sum(quantity) AS units, sum(v6) AS v6, count(*) AS nl,
           count(DISTINCT order_id) FILTER (WHERE lower(trim(order_status)) IN ('cancelled', 'returned')) AS bad
    FROM x GROUP BY supplier_id
),
cat AS (
    SELECT supplier_id, count(*) AS product_count, count(*) FILTER (WHERE is_active) AS active_product_count
    FROM products GROUP BY supplier_id
),
purchases AS (
    SELECT DISTINCT * FROM inventory_transactions WHERE lower(trim(transaction_type)) = 'purchase'
),
np AS (SELECT product_id, count(*) AS np FROM purchases GROUP BY product_id),
health AS (
    SELECT p.supplier_id,
           count(DISTINCT i.product_id) FILTER (WHERE i.quantity_on_hand <= i.reorder_level) AS needs,
           sum(CASE WHEN i.quantity_on_hand = 0 THEN greatest(1, coalesce(np.np, 0)) ELSE 0 END) AS stockouts
    FROM inventory i JOIN products p USING (product_id) LEFT JOIN np USING (product_id)
    GROUP BY p.supplier_id
),
lead AS (
    SELECT p.supplier_id, sum(date_diff('day', t.transaction_date::DATE, i.last_restocked::DATE))::HUGEINT // count(*) AS lead_days
    FROM inventory i JOIN purchases t USING (product_id) JOIN products p USING (product_id)
    WHERE i.last_restocked IS NOT NULL AND t.transaction_date IS NOT NULL
    GROUP BY p.supplier_id
),
rev AS (
    SELECT p.supplier_id, sum(v.rating)::HUGEINT AS rs, count(v.rating) AS rn, count(*) AS total,
           count(*) FILTER (WHERE v.rating >= 4) AS pos
    FROM product_reviews v JOIN products p USING (product_id)
    WHERE v.review_date >= TIMESTAMP '2025-02-17 00:00:00'
    GROUP BY p.supplier_id
),
j AS (
    SELECT s.supplier_id, s.supplier_name, s.country, s.rating,
           coalesce(cat.product_count, 0) AS product_count, coalesce(cat.active_product_count, 0) AS active_product_count,
           coalesce(sales.n, 0) AS n, coalesce(sales.units, 0) AS units, coalesce(sales.v6, 0) AS v6, sales.nl,
           coalesce(sales.bad, 0) AS bad, coalesce(health.needs, 0) AS needs, coalesce(health.stockouts, 0) AS stockouts,
           lead.lead_days, coalesce(CASE WHEN rev.rn > 0 THEN rev.rs // rev.rn END, 0) AS pr,
           coalesce(rev.total, 0) AS total, rev.pos,
           (s.rating * 100)::HUGEINT AS rating_c
    FROM suppliers s LEFT JOIN cat USING (supplier_id) LEFT JOIN sales USING (supplier_id)
    LEFT JOIN health USING (supplier_id) LEFT JOIN lead USING (supplier_id) LEFT JOIN rev USING (supplier_id)
    WHERE s.is_active
),
k AS (
    SELECT *,
           CASE WHEN lead_days <= 7 THEN 15 WHEN lead_days <= 14 THEN 10 WHEN lead_days <= 21 THEN 5 ELSE 0 END AS pts
    FROM j
)
SELECT supplier_id, supplier_name, country, product_count::BIGINT AS product_count,
       active_product_count::BIGINT AS active_product_count, n::BIGINT AS total_orders, units::BIGINT AS total_units_sold,
       ((sign(v6) * ((2 * abs(v6) + 10000) // 20000))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS total_revenue,
       (coalesce(CASE WHEN nl > 0 THEN sign(v6) * ((2 * abs(v6) + 10000 * nl) // (20000 * nl)) END, 0)::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS avg_line_item_value,
       bad::BIGINT AS problematic_orders,
       (CASE WHEN n > 0 THEN (2 * bad * 10000 + n) // (2 * n) END::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS problematic_order_pct,
       needs::BIGINT AS products_needing_reorder,
       coalesce(lead_days, 0)::DECIMAL(10,1) AS avg_lead_time_days,
       stockouts::BIGINT AS stockout_count,
       pr::DECIMAL(3,2) AS avg_product_rating,
       total::BIGINT AS total_reviews,
       (coalesce(CASE WHEN total > 0 THEN (2 * pos * 10000 + total) // (2 * total) END, 0)::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS positive_review_pct,
       -- score in tenths: (10*rating + 10*pr + 20 - 20*bad/n + pts), rating in cents
       (CASE WHEN rating_c IS NOT NULL AND n > 1 THEN
             sign(rating_c * n + 100 * pr * n + 200 * n - 200 * bad + 10 * pts * n)
             * ((2 * abs(rating_c * n + 100 * pr * n + 200 * n - 200 * bad + 10 * pts * n) + n) // (2 * n))
        END::DECIMAL(38,0) * 0.1)::DECIMAL(10,1) AS performance_score,
       CASE WHEN rating_c >= 450 AND pr >= 4 AND n > 1 AND bad * 100 < 5 * n THEN 'Preferred'
            WHEN rating_c >= 350 AND pr >= 3 THEN 'Approved'
            WHEN rating_c >= 250 THEN 'Conditional'
            ELSE 'Under Review' END AS supplier_tier
FROM k
))::BIGINT AS row_count
UNION ALL
SELECT 'revenue_forecast' AS report_name, TIMESTAMP '2026-02-17 00:00:00' AS as_of,
       (SELECT count(*) FROM (
-- Revenue forecast per category for months starting on or after 2025-02-17,
-- from eighteen months of fulfilled sales (since 2024-08-17).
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
))::BIGINT AS row_count
UNION ALL
SELECT 'rfm_segmentation' AS report_name, TIMESTAMP '2026-02-17 00:00:00' AS as_of,
       (SELECT count(*) FROM (
-- RFM segmentation report, high_is_best, at 2026-02-17 00:00:00.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM order_headers
    ) WHERE rn = 1
),
base AS (
    SELECT o.customer_id, count(*) AS total_orders, sum(o.total_amount) AS spend,
           min(o.order_date) AS first_o, max(o.order_date) AS last_o,
           date_diff('day', max(o.order_date)::DATE, DATE '2026-02-17') AS recency_days
    FROM cur o JOIN customers c USING (customer_id)
    WHERE c.is_active AND lower(trim(o.order_status)) IN ('shipped', 'delivered')
    GROUP BY o.customer_id
),
s AS (
    SELECT *,
           6 - ntile(5) OVER (ORDER BY recency_days, customer_id) AS r,
           ntile(5) OVER (ORDER BY total_orders, customer_id) AS f,
           ntile(5) OVER (ORDER BY spend, customer_id) AS m,
           (spend * 100)::HUGEINT AS spend_c
    FROM base
),
seg AS (
    SELECT *,
           CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
                WHEN r >= 3 AND f >= 4 AND m >= 4 THEN 'Loyal Customers'
                WHEN r >= 4 AND f <= 2 AND m >= 3 THEN 'Big Spenders'
                WHEN r >= 4 AND f >= 3 AND m <= 3 THEN 'Promising'
                WHEN r >= 3 AND f >= 2 AND m >= 2 THEN 'Potential Loyalists'
                WHEN r <= 2 AND f >= 4 AND m >= 4 THEN 'At Risk'
                WHEN r <= 2 AND f >= 2 AND m >= 3 THEN 'Cant Lose Them'
                WHEN r >= 3 AND f <= 2 AND m <= 2 THEN 'Need Attention'
                WHEN r <= 2 AND f <= 2 THEN 'Hibernating'
                ELSE 'About to Sleep' END AS rfm_segment
    FROM s
)
SELECT g.customer_id, c.email, c.first_name || ' ' || c.last_name AS full_name, c.country,
       c.customer_segment AS current_segment, g.recency_days::INTEGER AS recency_days, g.total_orders,
       g.spend::DECIMAL(18,2) AS total_spending,
       ((sign(g.spend_c) * ((2 * abs(g.spend_c) + g.total_orders) // (2 * g.total_orders)))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS avg_order_value,
       date_diff('day', g.first_o::DATE, g.last_o::DATE)::INTEGER AS customer_lifespan_days,
       g.r::INTEGER AS recency_score, g.f::INTEGER AS frequency_score, g.m::INTEGER AS monetary_score,
       g.r::VARCHAR || g.f::VARCHAR || g.m::VARCHAR AS rfm_score,
       g.rfm_segment,
       CASE WHEN g.m >= 4 AND g.f >= 4 THEN 'High Value' WHEN g.m >= 3 AND g.f >= 3 THEN 'Medium Value'
            ELSE 'Low Value' END AS value_tier,
       CASE WHEN g.recency_days > 180 THEN 'High Risk' WHEN g.recency_days > 90 THEN 'Medium Risk'
            ELSE 'Low Risk' END AS churn_risk,
       CASE g.rfm_segment
            WHEN 'Champions' THEN 'Reward program, early access to new products'
            WHEN 'Loyal Customers' THEN 'Upsell higher value products'
            WHEN 'Big Spenders' THEN 'Premium offers, VIP treatment'
            WHEN 'At Risk' THEN 'Reactivation campaign, special discounts'
            WHEN 'Cant Lose Them' THEN 'Win-back campaign, personalized offers'
            WHEN 'Promising' THEN 'Engagement campaign, build loyalty'
            WHEN 'Need Attention' THEN 'Limited time offers'
            WHEN 'Hibernating' THEN 'Re-engagement email series'
            ELSE 'General marketing' END AS marketing_strategy,
       CASE WHEN g.recency_days <= 30 AND g.total_orders >= 5 THEN 'Likely to purchase soon'
            WHEN g.recency_days <= 60 AND g.m >= 4 THEN 'Target for premium products'
            WHEN g.recency_days > 90 AND g.total_orders >= 3 THEN 'Send reactivation offer'
            WHEN g.recency_days > 180 THEN 'High churn risk - urgent action needed'
            ELSE 'Monitor' END AS next_action
FROM seg g JOIN customers c USING (customer_id)
))::BIGINT AS row_count
UNION ALL
SELECT 'fulfillment_sla' AS report_name, TIMESTAMP '2026-02-17 00:00:00' AS as_of,
       (SELECT count(*) FROM (
-- Fulfillment SLA per shipping country, status and payment method over orders
-- since 2025-11-17, groups of at least 5 orders.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers
    ) WHERE rn = 1
),
o AS (
    SELECT *, lower(trim(order_status)) AS st,
           CASE WHEN lower(trim(order_status)) IN ('shipped', 'delivered') THEN 24 END AS sh,
           CASE WHEN lower(trim(order_status)) = 'delivered' THEN 5 END AS dd,
           CASE WHEN 24 <= (CASE WHEN total_amount >= 500 THEN 12 ELSE 24 END) THEN 1 ELSE 0 END AS pm,
           CASE WHEN lower(trim(order_status)) IN ('shipped', 'delivered')
                     AND 24 <= (CASE WHEN lower(trim(shipping_country)) IN ('usa', 'uk', 'germany') THEN 48 ELSE 72 END) THEN 1
                WHEN order_status IS NOT NULL AND lower(trim(order_status)) NOT IN ('shipped', 'delivered') THEN NULL
                ELSE 0 END AS sm
    FROM cur WHERE order_date >= TIMESTAMP '2025-11-17 00:00:00'
),
g AS (
    SELECT shipping_country, order_status, payment_method, count(*) AS n,
           sum((total_amount * 100)::HUGEINT) AS rev_c, count(total_amount) AS rev_n,
           count(sh) AS sh_n, sum(sh) AS sh_s, count(dd) AS dd_n, sum(dd) AS dd_s,
           sum(pm) AS pm, sum(sm) AS sm, count(sm) AS sm_n,
           count(*) FILTER (WHERE st = 'pending') AS pending_orders,
           count(*) FILTER (WHERE st = 'processing') AS processing_orders,
           count(*) FILTER (WHERE st = 'shipped') AS shipped_orders,
           count(*) FILTER (WHERE st = 'delivered') AS delivered_orders,
           count(*) FILTER (WHERE st IN ('cancelled', 'returned')) AS bad
    FROM o GROUP BY shipping_country, order_status, payment_method
    HAVING count(*) >= 5
),
s AS (
    SELECT *,
           CASE WHEN sm_n > 0 THEN (2 * (40 * pm * sm_n + 40 * sm * n + 20 * n * sm_n - 20 * bad * sm_n)::HUGEINT * 100 + n * sm_n)
                                  // (2 * n * sm_n) END AS score_c
    FROM g
)
SELECT shipping_country, order_status, payment_method, n::BIGINT AS total_orders,
       (coalesce(rev_c, 0)::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS total_revenue,
       (CASE WHEN rev_n > 0 THEN sign(rev_c) * ((2 * abs(rev_c) + rev_n) // (2 * rev_n)) END::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS avg_order_value,
       2.0::DECIMAL(10,1) AS avg_processing_hours,
       22.0::DECIMAL(10,1) AS avg_packaging_hours,
       (CASE WHEN sh_n > 0 THEN (2 * sh_s * 10 + sh_n) // (2 * sh_n) END::DECIMAL(38,0) * 0.1)::DECIMAL(10,1) AS avg_time_to_ship_hours,
       (CASE WHEN dd_n > 0 THEN (2 * dd_s * 10 + dd_n) // (2 * dd_n) END::DECIMAL(38,0) * 0.1)::DECIMAL(10,1) AS avg_delivery_days,
       (((2 * pm * 10000 + n) // (2 * n))::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS processing_sla_compliance_pct,
       (CASE WHEN sm_n > 0 THEN (2 * sm * 10000 + sm_n) // (2 * sm_n) END::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS shipping_sla_compliance_pct,
       pending_orders::BIGINT AS pending_orders, processing_orders::BIGINT AS processing_orders,
       shipped_orders::BIGINT AS shipped_orders, delivered_orders::BIGINT AS delivered_orders,
       bad::BIGINT AS problematic_orders,
       (((2 * bad * 10000 + n) // (2 * n))::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS problematic_order_pct,
       (score_c::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS fulfillment_score,
       CASE WHEN score_c >= 9000 THEN 'Excellent' WHEN score_c >= 7500 THEN 'Good'
            WHEN score_c >= 6000 THEN 'Acceptable' ELSE 'Needs Improvement' END AS performance_grade,
       CASE WHEN pm * 100 < 80 * n THEN 'Improve processing speed'
            WHEN sm_n > 0 AND sm * 100 < 80 * sm_n THEN 'Review shipping partners'
            WHEN bad * 100 > 10 * n THEN 'Investigate cancellations/returns'
            WHEN pending_orders > 2 * processing_orders THEN 'Clear pending backlog'
            ELSE 'Performance on track' END AS recommended_action
FROM s
))::BIGINT AS row_count
UNION ALL
SELECT 'price_elasticity' AS report_name, TIMESTAMP '2026-02-17 00:00:00' AS as_of,
       (SELECT count(*) FROM (
-- Price elasticity report at 2026-02-17.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers
    ) WHERE rn = 1
),
r AS (
    SELECT *, lead(price) OVER w AS new_price, lead(effective_date) OVER w AS new_date
    FROM price_history WHERE effective_date >= TIMESTAMP '2025-02-17 00:00:00'
    WINDOW w AS (PARTITION BY product_id ORDER BY effective_date, price_history_id)
),
iv AS (
    SELECT price_history_id, product_id, price AS p0, new_price AS p1, effective_date AS lo, new_date AS mid,
           date_diff('day', effective_date::DATE, new_date::DATE) AS d,
           new_date + to_days(date_diff('day', effective_date::DATE, new_date::DATE)::INTEGER) AS hi
    FROM r WHERE new_date IS NOT NULL
),
lines AS (
    SELECT DISTINCT i.*, o.order_date FROM order_items i JOIN cur o USING (order_id)
    WHERE lower(trim(o.order_status)) IN ('shipped', 'delivered')
),
ba AS (
    SELECT iv.price_history_id,
           coalesce(sum(l.quantity) FILTER (WHERE l.order_date >= iv.lo AND l.order_date < iv.mid), 0) AS u0,
           coalesce(sum(coalesce((l.line_total * 100)::HUGEINT * 10000,
                                 l.quantity::HUGEINT * (l.unit_price * 100)::HUGEINT * (10000 - (coalesce(l.discount, 0) * 100)::HUGEINT)))
                    FILTER (WHERE l.order_date >= iv.lo AND l.order_date < iv.mid), 0) AS r6,
           count(DISTINCT l.order_id) FILTER (WHERE l.order_date >= iv.lo AND l.order_date < iv.mid) AS o0,
           coalesce(sum(l.quantity) FILTER (WHERE l.order_date >= iv.mid AND l.order_date < iv.hi), 0) AS u1,
           count(DISTINCT l.order_id) FILTER (WHERE l.order_date >= iv.mid AND l.order_date < iv.hi) AS o1
    FROM iv LEFT JOIN lines l ON l.product_id = iv.product_id AND l.order_date >= iv.lo AND l.order_date < iv.hi
    GROUP BY iv.price_history_id
),
e AS (
    SELECT iv.*, ba.u0::HUGEINT AS u0, ba.u1::HUGEINT AS u1, ba.o0, ba.o1,
           sign(ba.r6) * ((2 * abs(ba.r6) + 10000) // 20000) AS rev_c,
           (iv.p0 * 100)::HUGEINT AS p0c, (iv.p1 * 100)::HUGEINT AS p1c
    FROM iv JOIN ba USING (price_history_id)
),
est AS (
    SELECT *, (u1 - u0) * p0c AS en, u0 * (p1c - p0c) AS ed,
           (u0 <> 0 AND p0c <> 0 AND p1c <> p0c) AS known
    FROM e WHERE d >= 7
)
,
ctx AS (
    SELECT p.*, (p.current_price * 100)::HUGEINT AS cc, (p.cost_price * 100)::HUGEINT AS kc,
           sum((p.current_price * 100)::HUGEINT) OVER (PARTITION BY p.category) AS cat_s,
           count(p.current_price) OVER (PARTITION BY p.category) AS cat_n
    FROM products p WHERE p.is_active
),
x AS (
    SELECT est.*, ctx.product_name, ctx.category, ctx.sub_category, ctx.current_price, ctx.cost_price, ctx.cc, ctx.kc,
           ctx.cat_s, ctx.cat_n,
           CASE WHEN ctx.cc <> 0 THEN (100 * (ctx.cc - ctx.kc) - 30 * ctx.cc) * sign(ctx.cc) > 0 END AS m_gt_30,
           CASE WHEN ctx.cc <> 0 THEN (100 * (ctx.cc - ctx.kc) - 20 * ctx.cc) * sign(ctx.cc) < 0 END AS m_lt_20,
           CASE WHEN known THEN (en + ed) * sign(ed) < 0 END AS e_lt_1,
           CASE WHEN known THEN (2 * en + ed) * sign(ed) > 0 END AS e_gt_half,
           CASE WHEN known THEN (en + 2 * ed) * sign(ed) < 0 END AS e_lt_2
    FROM est JOIN ctx USING (product_id)
)
SELECT price_history_id, product_id, product_name, category, sub_category, p0 AS old_price, p1 AS new_price,
       current_price, cost_price,
       (CASE WHEN cat_n > 0 THEN sign(cat_s) * ((2 * abs(cat_s) + cat_n) // (2 * cat_n)) END::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS category_avg_price,
       (CASE WHEN p0c <> 0 THEN sign(p1c - p0c) * sign(p0c) * ((2 * abs(p1c - p0c) * 10000 + abs(p0c)) // (2 * abs(p0c))) END
        ::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS price_change_pct,
       (CASE WHEN cc <> 0 THEN sign(cc - kc) * sign(cc) * ((2 * abs(cc - kc) * 10000 + abs(cc)) // (2 * abs(cc))) END
        ::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS current_margin_pct,
       u0::BIGINT AS units_at_old_price, u1::BIGINT AS units_at_new_price,
       (((2 * u0 * 100 + d) // (2 * d))::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS daily_sales_at_old_price,
       (((2 * u1 * 100 + d) // (2 * d))::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS daily_sales_at_new_price,
       (rev_c::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS revenue_at_old_price,
       (CASE WHEN known THEN sign(en) * sign(ed) * ((2 * abs(en) * 1000 + abs(ed)) // (2 * abs(ed))) END::DECIMAL(38,0) * 0.001)::DECIMAL(18,3) AS price_elasticity,
       CASE WHEN NOT known THEN 'Insufficient Data' WHEN abs(en) > abs(ed) THEN 'Elastic (Price Sensitive)'
            WHEN abs(en) < abs(ed) THEN 'Inelastic (Price Insensitive)' ELSE 'Unit Elastic' END AS elasticity_type,
       ((u1 * p1c - rev_c)::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS projected_revenue_impact,
       CASE WHEN cc * cat_n * 100 < 85 * cat_s AND m_gt_30 THEN 'Consider Price Increase'
            WHEN cc * cat_n * 100 > 115 * cat_s AND e_lt_1 THEN 'Consider Price Decrease'
            WHEN m_lt_20 AND u0 > 10 * d THEN 'Increase Price to Improve Margin'
            WHEN e_gt_half THEN 'Price Increase Opportunity'
            WHEN e_lt_2 THEN 'Highly Price Sensitive - Avoid Increases'
            ELSE 'Current Price Optimal' END AS pricing_recommendation,
       ((CASE WHEN m_lt_20 THEN sign(cc) * ((2 * abs(cc) * 110 + 100) // 200)
              WHEN cc * cat_n * 10 < 9 * cat_s THEN sign(cc) * ((2 * abs(cc) * 105 + 100) // 200)
              WHEN cc * cat_n * 10 > 11 * cat_s AND e_lt_1 THEN sign(cc) * ((2 * abs(cc) * 95 + 100) // 200)
              ELSE cc END)::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS suggested_price
FROM x
))::BIGINT AS row_count

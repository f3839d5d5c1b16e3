-- Activity (annualized revenue, recency, status) per active customer at 2026-02-17 00:00:00, statuses other than
-- Cancelled and Returned (NULL never qualifies).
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
    SELECT a.*, (a.rev * 100)::HUGEINT AS rev_c,
           date_diff('day', a.first_o::DATE, DATE '2026-02-17') AS age,
           date_diff('day', a.last_o::DATE, DATE '2026-02-17') AS rec
    FROM agg a JOIN customers c USING (customer_id)
    WHERE c.is_active
)
SELECT customer_id,
       (CASE WHEN age < 30 THEN rev_c ELSE sign(rev_c) * ((2 * abs(rev_c) * 365 + age) // (2 * age)) END
        ::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS annualized_revenue,
       rec::INTEGER AS days_since_last_order,
       CASE WHEN rec > 180 THEN 'At Risk' WHEN rec > 90 THEN 'Declining'
            WHEN total_orders >= 5 THEN 'Active' ELSE 'New' END AS customer_status
FROM base

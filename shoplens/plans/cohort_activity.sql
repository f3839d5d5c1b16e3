-- Buyers, orders and revenue per registration month and month offset for active
-- customers registered since 2024-02-17 (24 months before the as_of date).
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
            - (year(c.registration_date) * 12 + month(c.registration_date)))::INTEGER AS month_offset
    FROM cur o JOIN customers c USING (customer_id)
    WHERE c.is_active AND c.registration_date >= TIMESTAMP '2024-02-17 00:00:00'
      AND lower(trim(o.order_status)) IN ('shipped', 'delivered')
)
SELECT cohort_month, month_offset, count(DISTINCT customer_id) AS customers, count(*) AS orders,
       sum(total_amount)::DECIMAL(18,2) AS revenue
FROM x GROUP BY cohort_month, month_offset

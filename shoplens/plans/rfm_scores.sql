-- RFM quintile scores, high_is_best, at 2026-02-17 00:00:00.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM order_headers
    ) WHERE rn = 1
),
base AS (
    SELECT o.customer_id, count(*) AS total_orders, sum(o.total_amount) AS spend,
           date_diff('day', max(o.order_date)::DATE, DATE '2026-02-17') AS recency_days
    FROM cur o JOIN customers c USING (customer_id)
    WHERE c.is_active AND lower(trim(o.order_status)) IN ('shipped', 'delivered')
    GROUP BY o.customer_id
),
s AS (
    SELECT *,
           6 - ntile(5) OVER (ORDER BY recency_days, customer_id) AS r,
           ntile(5) OVER (ORDER BY total_orders, customer_id) AS f,
           ntile(5) OVER (ORDER BY spend, customer_id) AS m
    FROM base
)
SELECT customer_id, recency_days::INTEGER AS recency_days, total_orders, spend::DECIMAL(18,2) AS total_spending,
       r::INTEGER AS recency_score, f::INTEGER AS frequency_score, m::INTEGER AS monetary_score,
       r::VARCHAR || f::VARCHAR || m::VARCHAR AS rfm_score
FROM s

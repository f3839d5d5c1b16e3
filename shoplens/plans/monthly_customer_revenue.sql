-- Revenue and order count per customer and month of current orders since 2023-01-01.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers
    ) WHERE rn = 1
)
SELECT customer_id, date_trunc('month', order_date)::DATE AS month, sum(total_amount)::DECIMAL(18,2) AS monthly_revenue,
       count(*)::BIGINT AS order_count
FROM cur WHERE order_date >= TIMESTAMP '2023-01-01 00:00:00'
GROUP BY 1, 2

-- Cumulative revenue per customer over current orders since 2024-01-01.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers
    ) WHERE rn = 1
)
SELECT order_id, customer_id, order_date, total_amount,
       sum(total_amount) OVER (PARTITION BY customer_id ORDER BY order_date, order_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(18,2) AS cumulative_revenue
FROM cur WHERE order_date >= TIMESTAMP '2024-01-01 00:00:00'

-- Customer totals since 2024-01-01, listed once per threshold passed (1000, then 5000).
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers
    ) WHERE rn = 1
),
t AS (SELECT customer_id, sum(total_amount)::DECIMAL(18,2) AS total FROM cur
      WHERE order_date >= TIMESTAMP '2024-01-01 00:00:00' GROUP BY customer_id)
SELECT customer_id, total, 1000 AS threshold FROM t WHERE total > 1000
UNION ALL
SELECT customer_id, total, 5000 AS threshold FROM t WHERE total > 5000

-- The monthly revenue rollup as booked at 2026-02-01 00:00:00 against today's, by month.
WITH booked AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month, sum(total_amount) AS r, count(*) AS n
    FROM (SELECT * FROM order_headers WHERE loaded_at < TIMESTAMP '2026-02-01 00:00:00'
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
    WHERE order_date >= TIMESTAMP '2023-01-01 00:00:00' AND order_date < TIMESTAMP '2026-02-01 00:00:00' GROUP BY 1, 2
),
now AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month, sum(total_amount) AS r, count(*) AS n
    FROM (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
    WHERE order_date >= TIMESTAMP '2023-01-01 00:00:00' AND order_date < TIMESTAMP '2026-02-01 00:00:00' GROUP BY 1, 2
),
m AS (
    SELECT month, count(b.n) AS booked_rows, count(c.n) AS current_rows, coalesce(sum(b.r), 0)::DECIMAL(18,2) AS booked_revenue,
           coalesce(sum(c.r), 0)::DECIMAL(18,2) AS current_revenue, coalesce(sum(b.n), 0)::BIGINT AS booked_orders,
           coalesce(sum(c.n), 0)::BIGINT AS current_orders, count(*) FILTER (c.n IS NULL) AS only_booked,
           count(*) FILTER (b.n IS NULL) AS only_current, count(*) FILTER (abs(b.r - c.r) > 0.01 OR b.n != c.n) AS changed
    FROM booked b FULL JOIN now c USING (customer_id, month) GROUP BY month
)
SELECT *, only_booked + only_current + changed = 0 AS reconciled FROM m

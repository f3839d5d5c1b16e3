-- Stage durations and waiting orders by country for orders since 2025-11-17, three months before 2026-02-17.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers
    ) WHERE rn = 1 AND order_date >= TIMESTAMP '2025-11-17 00:00:00'
),
reached AS (
    SELECT order_id, min(reached_at) FILTER (lower(trim(milestone)) = 'processing') AS m1,
           min(reached_at) FILTER (lower(trim(milestone)) = 'packed') AS m2,
           min(reached_at) FILTER (lower(trim(milestone)) = 'shipped') AS m3,
           min(reached_at) FILTER (lower(trim(milestone)) = 'delivered') AS m4
    FROM order_milestones GROUP BY order_id
),
o AS (
    SELECT *, coalesce(lower(trim(order_status)), '') NOT IN ('delivered', 'cancelled', 'returned') AS is_open
    FROM cur LEFT JOIN reached USING (order_id)
),
stages AS (
    SELECT shipping_country, 'processing' AS stage, order_date AS a, m1 AS b, coalesce(m1, m2, m3, m4) AS later, is_open FROM o
    UNION ALL SELECT shipping_country, 'packing', m1, m2, coalesce(m2, m3, m4), is_open FROM o
    UNION ALL SELECT shipping_country, 'shipping', m2, m3, coalesce(m3, m4), is_open FROM o
    UNION ALL SELECT shipping_country, 'delivery', m3, m4, m4, is_open FROM o
),
timed AS (
    SELECT shipping_country, stage, CASE WHEN b >= a THEN epoch_us(b) - epoch_us(a) END AS us,
           a IS NOT NULL AND later IS NULL AND is_open AS waits
    FROM stages
),
grouped AS (
    SELECT shipping_country, stage, count(us) AS n, count(*) FILTER (waits) AS w, sum(us) AS total, list_sort(list(us) FILTER (us IS NOT NULL)) AS us
    FROM timed WHERE us IS NOT NULL OR waits GROUP BY 1, 2
)
SELECT shipping_country, stage, n AS finished_orders, w AS waiting_orders,
       CASE WHEN n > 0 THEN total::DOUBLE / n / 3600000000 END AS avg_hours, us[(9 * n + 9) // 10]::DOUBLE / 3600000000 AS p90_hours
FROM grouped

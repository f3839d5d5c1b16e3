-- Per current order since 2025-11-17: fixed-offset milestones and SLA flags at 2026-02-17.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers
    ) WHERE rn = 1
),
o AS (
    SELECT order_id, order_date AS t, total_amount, order_status, lower(trim(order_status)) AS st, shipping_country,
           order_date + INTERVAL 2 HOUR AS p, order_date + INTERVAL 24 HOUR AS k,
           CASE WHEN lower(trim(order_status)) IN ('shipped', 'delivered') THEN order_date + INTERVAL 1 DAY END AS s,
           CASE WHEN lower(trim(order_status)) = 'delivered' THEN order_date + INTERVAL 5 DAY END AS d
    FROM cur WHERE order_date >= TIMESTAMP '2025-11-17 00:00:00'
),
h AS (
    SELECT *,
           date_diff('day', t::DATE, p::DATE) * 24 + hour(p) - hour(t) AS ph,
           date_diff('day', p::DATE, k::DATE) * 24 + hour(k) - hour(p) AS kh,
           date_diff('day', t::DATE, k::DATE) * 24 + hour(k) - hour(t) AS tk,
           date_diff('day', t::DATE, s::DATE) * 24 + hour(s) - hour(t) AS sh,
           date_diff('day', t::DATE, d::DATE) AS dd,
           CASE WHEN total_amount >= 500 THEN 12 ELSE 24 END AS psla,
           CASE WHEN lower(trim(shipping_country)) IN ('usa', 'uk', 'germany') THEN 48 ELSE 72 END AS ssla
    FROM o
)
SELECT order_id, p AS processing_start_time, k AS packaging_completed_time, s AS shipped_time, d AS delivered_time,
       ph::BIGINT AS processing_time_hours, kh::BIGINT AS packaging_time_hours, sh::BIGINT AS time_to_ship_hours,
       dd::BIGINT AS time_to_deliver_days, psla::INTEGER AS processing_sla_hours, ssla::INTEGER AS shipping_sla_hours,
       (CASE WHEN tk <= psla THEN 1 ELSE 0 END)::INTEGER AS processing_sla_met,
       (CASE WHEN sh <= ssla THEN 1
             WHEN order_status IS NOT NULL AND st NOT IN ('shipped', 'delivered') THEN NULL
             ELSE 0 END)::INTEGER AS shipping_sla_met,
       (date_diff('day', t::DATE, DATE '2026-02-17') * 24 + 0 - hour(t))::BIGINT AS order_age_hours
FROM h

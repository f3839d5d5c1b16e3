-- RFM segments of customers at 2025-08-17 and at 2026-02-17.
WITH earlier AS (
    WITH cur AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
            FROM order_headers
        ) WHERE rn = 1
    ),
    base AS (
        SELECT o.customer_id, count(*) AS total_orders, sum(o.total_amount) AS spend,
               date_diff('day', max(o.order_date)::DATE, DATE '2025-08-17') AS recency_days
        FROM cur o JOIN customers c USING (customer_id)
        WHERE o.order_date < DATE '2025-08-17' AND c.is_active AND lower(trim(o.order_status)) IN ('shipped', 'delivered')
        GROUP BY o.customer_id
    ),
    s AS (
        SELECT *,
               6 - ntile(5) OVER (ORDER BY recency_days, customer_id) AS r,
               ntile(5) OVER (ORDER BY total_orders, customer_id) AS f,
               ntile(5) OVER (ORDER BY spend, customer_id) AS m
        FROM base
    )
    SELECT customer_id,
           CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
                WHEN r >= 3 AND f >= 4 AND m >= 4 THEN 'Loyal Customers'
                WHEN r >= 4 AND f <= 2 AND m >= 3 THEN 'Big Spenders'
                WHEN r >= 4 AND f >= 3 AND m <= 3 THEN 'Promising'
                WHEN r >= 3 AND f >= 2 AND m >= 2 THEN 'Potential Loyalists'
                WHEN r <= 2 AND f >= 4 AND m >= 4 THEN 'At Risk'
                WHEN r <= 2 AND f >= 2 AND m >= 3 THEN 'Cant Lose Them'
                WHEN r >= 3 AND f <= 2 AND m <= 2 THEN 'Need Attention'
                WHEN r <= 2 AND f <= 2 THEN 'Hibernating'
                ELSE 'About to Sleep' END AS rfm_segment,
           CASE WHEN m >= 4 AND f >= 4 THEN 'High Value' WHEN m >= 3 AND f >= 3 THEN 'Medium Value'
                ELSE 'Low Value' END AS value_tier,
           CASE WHEN recency_days > 180 THEN 'High Risk' WHEN recency_days > 90 THEN 'Medium Risk'
                ELSE 'Low Risk' END AS churn_risk,
           CASE WHEN recency_days <= 30 AND total_orders >= 5 THEN 'Likely to purchase soon'
                WHEN recency_days <= 60 AND m >= 4 THEN 'Target for premium products'
                WHEN recency_days > 90 AND total_orders >= 3 THEN 'Send reactivation offer'
                WHEN recency_days > 180 THEN 'High churn risk - urgent action needed'
                ELSE 'Monitor' END AS next_action
    FROM s
),
later AS (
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
        WHERE o.order_date < DATE '2026-02-17' AND c.is_active AND lower(trim(o.order_status)) IN ('shipped', 'delivered')
        GROUP BY o.customer_id
    ),
    s AS (
        SELECT *,
               6 - ntile(5) OVER (ORDER BY recency_days, customer_id) AS r,
               ntile(5) OVER (ORDER BY total_orders, customer_id) AS f,
               ntile(5) OVER (ORDER BY spend, customer_id) AS m
        FROM base
    )
    SELECT customer_id,
           CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
                WHEN r >= 3 AND f >= 4 AND m >= 4 THEN 'Loyal Customers'
                WHEN r >= 4 AND f <= 2 AND m >= 3 THEN 'Big Spenders'
                WHEN r >= 4 AND f >= 3 AND m <= 3 THEN 'Promising'
                WHEN r >= 3 AND f >= 2 AND m >= 2 THEN 'Potential Loyalists'
                WHEN r <= 2 AND f >= 4 AND m >= 4 THEN 'At Risk'
                WHEN r <= 2 AND f >= 2 AND m >= 3 THEN 'Cant Lose Them'
                WHEN r >= 3 AND f <= 2 AND m <= 2 THEN 'Need Attention'
                WHEN r <= 2 AND f <= 2 THEN 'Hibernating'
                ELSE 'About to Sleep' END AS rfm_segment,
           CASE WHEN m >= 4 AND f >= 4 THEN 'High Value' WHEN m >= 3 AND f >= 3 THEN 'Medium Value'
                ELSE 'Low Value' END AS value_tier,
           CASE WHEN recency_days > 180 THEN 'High Risk' WHEN recency_days > 90 THEN 'Medium Risk'
                ELSE 'Low Risk' END AS churn_risk,
           CASE WHEN recency_days <= 30 AND total_orders >= 5 THEN 'Likely to purchase soon'
                WHEN recency_days <= 60 AND m >= 4 THEN 'Target for premium products'
                WHEN recency_days > 90 AND total_orders >= 3 THEN 'Send reactivation offer'
                WHEN recency_days > 180 THEN 'High churn risk - urgent action needed'
                ELSE 'Monitor' END AS next_action
    FROM s
),
n AS (
    SELECT e.rfm_segment AS from_segment, l.rfm_segment AS to_segment, count(*)::BIGINT AS customers
    FROM later l LEFT JOIN earlier e USING (customer_id) GROUP BY 1, 2
)
SELECT from_segment, to_segment, customers, (((20000 * customers + s) // (2 * s))::DECIMAL(18,0) * 0.01)::DECIMAL(5,2) AS pct_of_from
FROM (SELECT *, sum(customers) OVER (PARTITION BY from_segment) AS s FROM n)

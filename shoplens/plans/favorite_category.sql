-- Favourite category per customer over orders not Cancelled or Returned.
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
lines AS (
    SELECT DISTINCT i.*, q.customer_id FROM order_items i JOIN q USING (order_id)
),
spend AS (
    SELECT l.customer_id, p.category,
           sum(coalesce(l.line_total::DECIMAL(34,6),
                        (l.quantity::DECIMAL(12,0) * l.unit_price * (100 - coalesce(l.discount, 0)) * 0.01)::DECIMAL(34,6))) AS s
    FROM lines l JOIN products p USING (product_id)
    GROUP BY l.customer_id, p.category
)
SELECT customer_id, category AS favorite_category, round(s, 2)::DECIMAL(18,2) AS favorite_category_spend
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY s DESC, category) AS r FROM spend)
WHERE r = 1

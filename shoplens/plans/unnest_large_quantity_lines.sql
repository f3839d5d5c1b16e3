-- Distinct lines of current orders with quantity above 5.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers
    ) WHERE rn = 1
)
SELECT i.order_id, i.product_id, i.quantity
FROM (SELECT DISTINCT * FROM order_items) i JOIN cur USING (order_id)
WHERE i.quantity > 5

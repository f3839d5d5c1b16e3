-- Current orders with their distinct lines as sorted structs.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers
    ) WHERE rn = 1
),
lines AS (SELECT DISTINCT i.* FROM order_items i JOIN cur USING (order_id))
SELECT c.order_id, c.customer_id, c.order_date,
       list(struct_pack(product_id := l.product_id, product_name := p.product_name, quantity := l.quantity,
                        unit_price := l.unit_price) ORDER BY l.product_id, l.quantity, l.unit_price) AS items
FROM cur c JOIN lines l USING (order_id) LEFT JOIN products p ON p.product_id = l.product_id
GROUP BY c.order_id, c.customer_id, c.order_date

-- Reorder plan per active stocked product at 2026-02-17.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers
    ) WHERE rn = 1
),
lines AS (
    SELECT DISTINCT i.*, o.order_date FROM order_items i JOIN cur o USING (order_id)
    WHERE lower(trim(o.order_status)) IN ('shipped', 'delivered', 'processing')
),
v AS (
    SELECT product_id,
           coalesce(sum(quantity) FILTER (WHERE order_date >= TIMESTAMP '2026-01-18 00:00:00'), 0) AS q30,
           coalesce(sum(quantity) FILTER (WHERE order_date >= TIMESTAMP '2025-12-19 00:00:00'), 0) AS q60,
           coalesce(sum(quantity) FILTER (WHERE order_date >= TIMESTAMP '2025-11-19 00:00:00'), 0) AS q90
    FROM lines GROUP BY product_id
),
price AS (
    SELECT product_id, sum((unit_price * 100)::HUGEINT) AS pc, count(unit_price) AS pn
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY product_id
),
vel AS (
    SELECT p.product_id, p.supplier_id, p.product_name, p.category,
           coalesce(q30, 0)::HUGEINT AS q30,
           sign(30 * coalesce(q30, 0)::HUGEINT + 9 * coalesce(q60, 0) + 4 * coalesce(q90, 0))
             * ((2 * abs(30 * coalesce(q30, 0)::HUGEINT + 9 * coalesce(q60, 0) + 4 * coalesce(q90, 0)) * 100 + 1800) // 3600) AS rate_c,
           CASE WHEN pn > 0 THEN sign(pc) * ((2 * abs(pc) * 10000 + pn) // (2 * pn)) END AS price6
    FROM products p LEFT JOIN v USING (product_id) LEFT JOIN price USING (product_id)
    WHERE p.is_active
),
stock AS (
    SELECT product_id, sum(quantity_on_hand)::HUGEINT AS stock, min(reorder_level) AS lvl, min(reorder_quantity) AS rq,
           count(DISTINCT warehouse_location) AS wc,
           string_agg(warehouse_location || ':' || quantity_on_hand::VARCHAR, ', ' ORDER BY warehouse_location, quantity_on_hand) AS listing
    FROM inventory GROUP BY product_id
),
purchases AS (
    SELECT DISTINCT * FROM inventory_transactions WHERE lower(trim(transaction_type)) = 'purchase'
),
lead AS (
    SELECT s.supplier_id, s.supplier_name, s.country, s.rating,
           (SELECT sum(date_diff('day', t.transaction_date::DATE, i.last_restocked::DATE))::HUGEINT
                   // count(*)
            FROM inventory i JOIN purchases t USING (product_id) JOIN products p USING (product_id)
            WHERE p.supplier_id = s.supplier_id AND i.last_restocked IS NOT NULL AND t.transaction_date IS NOT NULL) AS lead_days
    FROM suppliers s WHERE s.is_active
),
plan AS (
    SELECT vel.*, stock.stock, stock.lvl, stock.rq, stock.wc, stock.listing,
           lead.supplier_name, lead.country AS supplier_country, lead.rating AS supplier_rating,
           coalesce(lead.lead_days, 14) AS ld,
           CASE WHEN vel.q30 = 0 THEN 999 ELSE (stock.stock * 30) // vel.q30 END AS days,
           CASE WHEN stock.stock <= stock.lvl THEN 'CRITICAL' WHEN 2 * stock.stock <= 3 * stock.lvl THEN 'HIGH'
                WHEN stock.stock <= 2 * stock.lvl THEN 'MEDIUM' ELSE 'LOW' END AS priority
    FROM vel JOIN stock USING (product_id) LEFT JOIN lead USING (supplier_id)
),
q AS (
    SELECT *,
           -- quantity in thousandths: rq + (rate_c / 100) * lead * 1.5
           CASE WHEN days < ld THEN rq * 1000 + rate_c * ld * 15
                WHEN priority IN ('CRITICAL', 'HIGH') THEN rq * 1000 ELSE 0 END AS qty1000
    FROM plan
    WHERE priority <> 'LOW' OR days < 30
)
SELECT product_id, days::BIGINT AS days_until_stockout, ld::BIGINT AS estimated_lead_time_days, priority AS reorder_priority,
       (qty1000 // 1000)::BIGINT AS recommended_order_qty,
       (CASE WHEN price6 IS NOT NULL THEN sign(qty1000 * price6) * ((2 * abs(qty1000 * price6) + 10000000) // 20000000) END
        ::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS estimated_order_value
FROM q

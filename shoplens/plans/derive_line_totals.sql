-- Computed line totals (half up to cents) against stored ones.
WITH x AS (
    SELECT order_item_id, line_total,
           CASE WHEN quantity IS NOT NULL AND unit_price IS NOT NULL THEN
               quantity::HUGEINT * (unit_price * 100)::HUGEINT * (10000 - (coalesce(discount, 0) * 100)::HUGEINT) END AS v6
    FROM order_items
),
y AS (SELECT *, ((sign(v6) * ((2 * abs(v6) + 10000) // 20000))::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS computed FROM x)
SELECT order_item_id, line_total AS stored_total, computed AS computed_total,
       CASE WHEN line_total IS NOT NULL THEN line_total <> computed END AS mismatch
FROM y

-- Products needing reorder and stockouts (each empty row counted max(1, purchases) times) per active supplier.
WITH purchases AS (
    SELECT product_id, count(*) AS np
    FROM (SELECT DISTINCT * FROM inventory_transactions WHERE lower(trim(transaction_type)) = 'purchase')
    GROUP BY product_id
),
inv AS (
    SELECT p.supplier_id, i.product_id, i.quantity_on_hand, i.reorder_level, coalesce(pu.np, 0) AS np
    FROM inventory i JOIN products p USING (product_id) LEFT JOIN purchases pu USING (product_id)
),
agg AS (
    SELECT supplier_id,
           count(DISTINCT product_id) FILTER (WHERE quantity_on_hand <= reorder_level) AS needs,
           sum(CASE WHEN quantity_on_hand = 0 THEN greatest(1, np) ELSE 0 END) AS stockouts
    FROM inv GROUP BY supplier_id
)
SELECT s.supplier_id, coalesce(needs, 0)::BIGINT AS products_needing_reorder, coalesce(stockouts, 0)::BIGINT AS stockout_count
FROM suppliers s LEFT JOIN agg USING (supplier_id)
WHERE s.is_active

-- Stock across warehouses per product with inventory.
SELECT product_id, sum(quantity_on_hand)::BIGINT AS total_stock_on_hand, min(reorder_level)::BIGINT AS min_reorder_level,
       min(reorder_quantity)::BIGINT AS reorder_quantity, count(DISTINCT warehouse_location)::BIGINT AS warehouse_count,
       string_agg(warehouse_location || ':' || quantity_on_hand::VARCHAR, ', '
                  ORDER BY warehouse_location, quantity_on_hand) AS stock_by_warehouse
FROM inventory GROUP BY product_id

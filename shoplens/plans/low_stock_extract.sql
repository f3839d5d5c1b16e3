-- Inventory rows at or below their reorder level.
SELECT inventory_id, product_id, warehouse_location, quantity_on_hand, reorder_level
FROM inventory WHERE quantity_on_hand <= reorder_level

-- Consecutive ids for distinct order lines in (order_id, order_item_id, product_id) order.
SELECT order_item_id, order_id, row_number() OVER (ORDER BY order_id, order_item_id, product_id)::BIGINT AS surrogate_id
FROM (SELECT DISTINCT * FROM order_items)

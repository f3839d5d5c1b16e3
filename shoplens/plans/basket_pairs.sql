-- Orders holding each unordered pair of distinct products, over all order lines, pairs in at least 5 orders.
WITH items AS (
    SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS pair_orders
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id
HAVING count(*) >= 5

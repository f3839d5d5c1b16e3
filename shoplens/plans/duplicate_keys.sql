-- Key values held by two or more distinct rows, and customer emails shared by several customers.
WITH d AS (
    SELECT 'customers' AS t, 'primary' AS kn, customer_id::VARCHAR AS kv FROM (SELECT DISTINCT * FROM customers)
    UNION ALL SELECT 'suppliers', 'primary', supplier_id::VARCHAR FROM (SELECT DISTINCT * FROM suppliers)
    UNION ALL SELECT 'products', 'primary', product_id::VARCHAR FROM (SELECT DISTINCT * FROM products)
    UNION ALL SELECT 'order_headers', 'primary', order_id::VARCHAR || '|' || strftime(loaded_at, '%Y-%m-%d %H:%M:%S')
        FROM (SELECT DISTINCT * FROM order_headers)
    UNION ALL SELECT 'order_items', 'primary', order_item_id::VARCHAR FROM (SELECT DISTINCT * FROM order_items)
    UNION ALL SELECT 'inventory', 'primary', inventory_id::VARCHAR FROM (SELECT DISTINCT * FROM inventory)
    UNION ALL SELECT 'inventory_transactions', 'primary', transaction_id::VARCHAR FROM (SELECT DISTINCT * FROM inventory_transactions)
    UNION ALL SELECT 'product_reviews', 'primary', review_id::VARCHAR FROM (SELECT DISTINCT * FROM product_reviews)
    UNION ALL SELECT 'price_history', 'primary', price_history_id::VARCHAR FROM (SELECT DISTINCT * FROM price_history)
    UNION ALL SELECT 'customers', 'email', lower(trim(email)) FROM (SELECT DISTINCT * FROM customers)
)
SELECT t AS table_name, kn AS key_name, kv AS key_value, count(*)::BIGINT AS distinct_rows
FROM d WHERE kv IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1

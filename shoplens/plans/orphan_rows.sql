-- Child key values that match no parent row, per relationship.
WITH rel AS (
    SELECT 'products' AS t, 'supplier_id' AS c, supplier_id AS k FROM products
    WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)
    UNION ALL SELECT 'order_headers', 'customer_id', customer_id FROM order_headers
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
    UNION ALL SELECT 'order_items', 'order_id', order_id FROM order_items
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
    UNION ALL SELECT 'order_items', 'product_id', product_id FROM order_items
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
    UNION ALL SELECT 'inventory', 'product_id', product_id FROM inventory
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
    UNION ALL SELECT 'inventory_transactions', 'product_id', product_id FROM inventory_transactions
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
    UNION ALL SELECT 'inventory_transactions', 'order_id', order_id FROM inventory_transactions
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
    UNION ALL SELECT 'product_reviews', 'product_id', product_id FROM product_reviews
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
    UNION ALL SELECT 'product_reviews', 'customer_id', customer_id FROM product_reviews
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
    UNION ALL SELECT 'price_history', 'product_id', product_id FROM price_history
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
)
SELECT t AS child_table, c AS child_column, k AS key_value, count(*)::BIGINT AS child_rows FROM rel GROUP BY 1, 2, 3

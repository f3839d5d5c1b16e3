-- NOT NULL, length, allowed-value and range violations per table, column and rule.
SELECT table_name, column_name, rule, violations::BIGINT AS violations FROM (
    SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(customer_id IS NULL, false)) AS violations FROM customers
    UNION ALL SELECT 'customers' AS table_name, 'email' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(email IS NULL, false)) AS violations FROM customers
    UNION ALL SELECT 'customers' AS table_name, 'first_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(first_name IS NULL, false)) AS violations FROM customers
    UNION ALL SELECT 'customers' AS table_name, 'last_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(last_name IS NULL, false)) AS violations FROM customers
    UNION ALL SELECT 'customers' AS table_name, 'email' AS column_name, 'length' AS rule, count(*) FILTER (WHERE coalesce(length(email) > 255, false)) AS violations FROM customers
    UNION ALL SELECT 'customers' AS table_name, 'first_name' AS column_name, 'length' AS rule, count(*) FILTER (WHERE coalesce(length(first_name) > 100, false)) AS violations FROM customers
    UNION ALL SELECT 'customers' AS table_name, 'last_name' AS column_name, 'length' AS rule, count(*) FILTER (WHERE coalesce(length(last_name) > 100, false)) AS violations FROM customers
    UNION ALL SELECT 'customers' AS table_name, 'country' AS column_name, 'length' AS rule, count(*) FILTER (WHERE coalesce(length(country) > 50, false)) AS violations FROM customers
    UNION ALL SELECT 'customers' AS table_name, 'customer_segment' AS column_name, 'length' AS rule, count(*) FILTER (WHERE coalesce(length(customer_segment) > 20, false)) AS violations FROM customers
    UNION ALL SELECT 'customers' AS table_name, 'customer_segment' AS column_name, 'enum' AS rule, count(*) FILTER (WHERE coalesce(customer_segment NOT IN ('Bronze', 'Silver', 'Gold', 'Platinum'), false)) AS violations FROM customers
    UNION ALL SELECT 'suppliers' AS table_name, 'supplier_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(supplier_id IS NULL, false)) AS violations FROM suppliers
    UNION ALL SELECT 'suppliers' AS table_name, 'supplier_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(supplier_name IS NULL, false)) AS violations FROM suppliers
    UNION ALL SELECT 'suppliers' AS table_name, 'supplier_name' AS column_name, 'length' AS rule, count(*) FILTER (WHERE coalesce(length(supplier_name) > 200, false)) AS violations FROM suppliers
    UNION ALL SELECT 'suppliers' AS table_name, 'country' AS column_name, 'length' AS rule, count(*) FILTER (WHERE coalesce(length(country) > 50, false)) AS violations FROM suppliers
    UNION ALL SELECT 'suppliers' AS table_name, 'contact_email' AS column_name, 'length' AS rule, count(*) FILTER (WHERE coalesce(length(contact_email) > 255, false)) AS violations FROM suppliers
    UNION ALL SELECT 'suppliers' AS table_name, 'rating' AS column_name, 'range' AS rule, count(*) FILTER (WHERE coalesce(rating < 0 OR rating > 5, false)) AS violations FROM suppliers
    UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(product_id IS NULL, false)) AS violations FROM products
    UNION ALL SELECT 'products' AS table_name, 'product_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(product_name IS NULL, false)) AS violations FROM products
    UNION ALL SELECT 'products' AS table_name, 'category' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(category IS NULL, false)) AS violations FROM products
    UNION ALL SELECT 'products' AS table_name, 'supplier_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(supplier_id IS NULL, false)) AS violations FROM products
    UNION ALL SELECT 'products' AS table_name, 'base_price' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(base_price IS NULL, false)) AS violations FROM products
    UNION ALL SELECT 'products' AS table_name, 'current_price' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(current_price IS NULL, false)) AS violations FROM products
    UNION ALL SELECT 'products' AS table_name, 'cost_price' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(cost_price IS NULL, false)) AS violations FROM products
    UNION ALL SELECT 'products' AS table_name, 'product_name' AS column_name, 'length' AS rule, count(*) FILTER (WHERE coalesce(length(product_name) > 200, false)) AS violations FROM products
    UNION ALL SELECT 'products' AS table_name, 'category' AS column_name, 'length' AS rule, count(*) FILTER (WHERE coalesce(length(category) > 100, false)) AS violations FROM products
    UNION ALL SELECT 'products' AS table_name, 'sub_category' AS column_name, 'length' AS rule, count(*) FILTER (WHERE coalesce(length(sub_category) > 100, false)) AS violations FROM products
    UNION ALL SELECT 'order_headers' AS table_name, 'order_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(order_id IS NULL, false)) AS violations FROM order_headers
    UNION ALL SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(customer_id IS NULL, false)) AS violations FROM order_headers
    UNION ALL SELECT 'order_headers' AS table_name, 'order_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(order_date IS NULL, false)) AS violations FROM order_headers
    UNION ALL SELECT 'order_headers' AS table_name, 'total_amount' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(total_amount IS NULL, false)) AS violations FROM order_headers
    UNION ALL SELECT 'order_headers' AS table_name, 'order_status' AS column_name, 'length' AS rule, count(*) FILTER (WHERE coalesce(length(order_status) > 20, false)) AS violations FROM order_headers
    UNION ALL SELECT 'order_headers' AS table_name, 'order_status' AS column_name, 'enum' AS rule, count(*) FILTER (WHERE coalesce(order_status NOT IN ('Pending', 'Processing', 'Shipped', 'Delivered', 'Cancelled', 'Returned'), false)) AS violations FROM order_headers
    UNION ALL SELECT 'order_headers' AS table_name, 'payment_method' AS column_name, 'length' AS rule, count(*) FILTER (WHERE coalesce(length(payment_method) > 50, false)) AS violations FROM order_headers
    UNION ALL SELECT 'order_headers' AS table_name, 'shipping_country' AS column_name, 'length' AS rule, count(*) FILTER (WHERE coalesce(length(shipping_country) > 50, false)) AS violations FROM order_headers
    UNION ALL SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(order_item_id IS NULL, false)) AS violations FROM order_items
    UNION ALL SELECT 'order_items' AS table_name, 'order_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(order_id IS NULL, false)) AS violations FROM order_items
    UNION ALL SELECT 'order_items' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(product_id IS NULL, false)) AS violations FROM order_items
    UNION ALL SELECT 'order_items' AS table_name, 'quantity' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(quantity IS NULL, false)) AS violations FROM order_items
    UNION ALL SELECT 'order_items' AS table_name, 'unit_price' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(unit_price IS NULL, false)) AS violations FROM order_items
    UNION ALL SELECT 'inventory' AS table_name, 'inventory_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(inventory_id IS NULL, false)) AS violations FROM inventory
    UNION ALL SELECT 'inventory' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(product_id IS NULL, false)) AS violations FROM inventory
    UNION ALL SELECT 'inventory' AS table_name, 'warehouse_location' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(warehouse_location IS NULL, false)) AS violations FROM inventory
    UNION ALL SELECT 'inventory' AS table_name, 'quantity_on_hand' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(quantity_on_hand IS NULL, false)) AS violations FROM inventory
    UNION ALL SELECT 'inventory' AS table_name, 'reorder_level' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(reorder_level IS NULL, false)) AS violations FROM inventory
    UNION ALL SELECT 'inventory' AS table_name, 'reorder_quantity' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(reorder_quantity IS NULL, false)) AS violations FROM inventory
    UNION ALL SELECT 'inventory' AS table_name, 'warehouse_location' AS column_name, 'length' AS rule, count(*) FILTER (WHERE coalesce(length(warehouse_location) > 100, false)) AS violations FROM inventory
    UNION ALL SELECT 'inventory_transactions' AS table_name, 'transaction_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(transaction_id IS NULL, false)) AS violations FROM inventory_transactions
    UNION ALL SELECT 'inventory_transactions' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(product_id IS NULL, false)) AS violations FROM inventory_transactions
    UNION ALL SELECT 'inventory_transactions' AS table_name, 'quantity' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(quantity IS NULL, false)) AS violations FROM inventory_transactions
    UNION ALL SELECT 'inventory_transactions' AS table_name, 'transaction_type' AS column_name, 'length' AS rule, count(*) FILTER (WHERE coalesce(length(transaction_type) > 20, false)) AS violations FROM inventory_transactions
    UNION ALL SELECT 'inventory_transactions' AS table_name, 'transaction_type' AS column_name, 'enum' AS rule, count(*) FILTER (WHERE coalesce(transaction_type NOT IN ('Purchase', 'Sale', 'Return', 'Adjustment'), false)) AS violations FROM inventory_transactions
    UNION ALL SELECT 'inventory_transactions' AS table_name, 'notes' AS column_name, 'length' AS rule, count(*) FILTER (WHERE coalesce(length(notes) > 500, false)) AS violations FROM inventory_transactions
    UNION ALL SELECT 'product_reviews' AS table_name, 'review_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(review_id IS NULL, false)) AS violations FROM product_reviews
    UNION ALL SELECT 'product_reviews' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(product_id IS NULL, false)) AS violations FROM product_reviews
    UNION ALL SELECT 'product_reviews' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(customer_id IS NULL, false)) AS violations FROM product_reviews
    UNION ALL SELECT 'product_reviews' AS table_name, 'review_text' AS column_name, 'length' AS rule, count(*) FILTER (WHERE coalesce(length(review_text) > 2000, false)) AS violations FROM product_reviews
    UNION ALL SELECT 'product_reviews' AS table_name, 'rating' AS column_name, 'range' AS rule, count(*) FILTER (WHERE coalesce(rating < 1 OR rating > 5, false)) AS violations FROM product_reviews
    UNION ALL SELECT 'price_history' AS table_name, 'price_history_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(price_history_id IS NULL, false)) AS violations FROM price_history
    UNION ALL SELECT 'price_history' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(product_id IS NULL, false)) AS violations FROM price_history
    UNION ALL SELECT 'price_history' AS table_name, 'price' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(price IS NULL, false)) AS violations FROM price_history
    UNION ALL SELECT 'price_history' AS table_name, 'effective_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE coalesce(effective_date IS NULL, false)) AS violations FROM price_history
    UNION ALL SELECT 'price_history' AS table_name, 'change_reason' AS column_name, 'length' AS rule, count(*) FILTER (WHERE coalesce(length(change_reason) > 200, false)) AS violations FROM price_history
) WHERE violations > 0

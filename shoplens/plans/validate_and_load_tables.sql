-- Per-table counts of validate-and-load: rows read, collapsed by step 1, quarantined by the
-- constraint, duplicate-key and foreign-key checks on the conformed tables, and loaded.
WITH s1_customers AS (SELECT DISTINCT * FROM customers),
s2_customers AS (SELECT customer_id AS customer_id, email AS email, first_name AS first_name, last_name AS last_name, country AS country, registration_date AS registration_date, CASE WHEN lower(trim(customer_segment)) = 'bronze' THEN 'Bronze' WHEN lower(trim(customer_segment)) = 'silver' THEN 'Silver' WHEN lower(trim(customer_segment)) = 'gold' THEN 'Gold' WHEN lower(trim(customer_segment)) = 'platinum' THEN 'Platinum' ELSE customer_segment END AS customer_segment, coalesce(is_active, true) AS is_active FROM s1_customers),
s1_suppliers AS (SELECT DISTINCT * FROM suppliers),
s2_suppliers AS (SELECT supplier_id AS supplier_id, supplier_name AS supplier_name, country AS country, contact_email AS contact_email, rating AS rating, coalesce(is_active, true) AS is_active FROM s1_suppliers),
s1_products AS (SELECT DISTINCT * FROM products),
s2_products AS (SELECT product_id AS product_id, product_name AS product_name, category AS category, sub_category AS sub_category, supplier_id AS supplier_id, base_price AS base_price, current_price AS current_price, cost_price AS cost_price, coalesce(is_active, true) AS is_active, created_date AS created_date, description AS description, tags AS tags, metadata AS metadata FROM s1_products),
s1_order_headers AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers) WHERE rn = 1),
s2_order_headers AS (SELECT order_id AS order_id, customer_id AS customer_id, order_date AS order_date, total_amount AS total_amount, coalesce(shipping_cost, 0) AS shipping_cost, coalesce(tax_amount, 0) AS tax_amount, CASE WHEN lower(trim(order_status)) = 'pending' THEN 'Pending' WHEN lower(trim(order_status)) = 'processing' THEN 'Processing' WHEN lower(trim(order_status)) = 'shipped' THEN 'Shipped' WHEN lower(trim(order_status)) = 'delivered' THEN 'Delivered' WHEN lower(trim(order_status)) = 'cancelled' THEN 'Cancelled' WHEN lower(trim(order_status)) = 'returned' THEN 'Returned' ELSE order_status END AS order_status, payment_method AS payment_method, shipping_country AS shipping_country, loaded_at AS loaded_at FROM s1_order_headers),
s1_order_items AS (SELECT DISTINCT * FROM order_items),
s2_order_items AS (SELECT order_item_id AS order_item_id, order_id AS order_id, product_id AS product_id, quantity AS quantity, unit_price AS unit_price, coalesce(discount, 0) AS discount, coalesce(line_total, ((sign(quantity::HUGEINT * (unit_price * 100)::HUGEINT * (10000 - (coalesce(discount, 0) * 100)::HUGEINT)) * ((2 * abs(quantity::HUGEINT * (unit_price * 100)::HUGEINT * (10000 - (coalesce(discount, 0) * 100)::HUGEINT)) + 10000) // 20000))::DECIMAL(38,0) * 0.01)::DECIMAL(12,2)) AS line_total FROM s1_order_items),
s1_inventory AS (SELECT DISTINCT * FROM inventory),
s2_inventory AS (SELECT inventory_id AS inventory_id, product_id AS product_id, warehouse_location AS warehouse_location, quantity_on_hand AS quantity_on_hand, reorder_level AS reorder_level, reorder_quantity AS reorder_quantity, last_restocked AS last_restocked FROM s1_inventory),
s1_inventory_transactions AS (SELECT DISTINCT * FROM inventory_transactions),
s2_inventory_transactions AS (SELECT transaction_id AS transaction_id, product_id AS product_id, CASE WHEN lower(trim(transaction_type)) = 'purchase' THEN 'Purchase' WHEN lower(trim(transaction_type)) = 'sale' THEN 'Sale' WHEN lower(trim(transaction_type)) = 'return' THEN 'Return' WHEN lower(trim(transaction_type)) = 'adjustment' THEN 'Adjustment' ELSE transaction_type END AS transaction_type, quantity AS quantity, transaction_date AS transaction_date, order_id AS order_id, notes AS notes FROM s1_inventory_transactions),
s1_product_reviews AS (SELECT DISTINCT * FROM product_reviews),
s2_product_reviews AS (SELECT review_id AS review_id, product_id AS product_id, customer_id AS customer_id, rating AS rating, review_text AS review_text, review_date AS review_date, coalesce(is_verified_purchase, false) AS is_verified_purchase FROM s1_product_reviews),
s1_price_history AS (SELECT DISTINCT * FROM price_history),
s2_price_history AS (SELECT price_history_id AS price_history_id, product_id AS product_id, price AS price, effective_date AS effective_date, end_date AS end_date, change_reason AS change_reason FROM s1_price_history),
q_customers AS (SELECT count(*) AS n, count(*) FILTER (WHERE (customer_id IS NULL) OR (email IS NULL) OR (first_name IS NULL) OR (last_name IS NULL) OR (coalesce(length(email) > 255, false)) OR (coalesce(length(first_name) > 100, false)) OR (coalesce(length(last_name) > 100, false)) OR (coalesce(length(country) > 50, false)) OR (coalesce(length(customer_segment) > 20, false)) OR (coalesce(customer_segment NOT IN ('Bronze', 'Silver', 'Gold', 'Platinum'), false)) OR (EXISTS (SELECT 1 FROM s2_customers d WHERE d.customer_id = x.customer_id GROUP BY d.customer_id HAVING count(*) > 1)) OR ((x.email IS NOT NULL AND x.customer_id <> (SELECT min(c2.customer_id) FROM s2_customers c2 WHERE lower(trim(c2.email)) = lower(trim(x.email)))))) AS bad FROM s2_customers x),
q_suppliers AS (SELECT count(*) AS n, count(*) FILTER (WHERE (supplier_id IS NULL) OR (supplier_name IS NULL) OR (coalesce(length(supplier_name) > 200, false)) OR (coalesce(length(country) > 50, false)) OR (coalesce(length(contact_email) > 255, false)) OR (coalesce(rating < 0 OR rating > 5, false)) OR (EXISTS (SELECT 1 FROM s2_suppliers d WHERE d.supplier_id = x.supplier_id GROUP BY d.supplier_id HAVING count(*) > 1))) AS bad FROM s2_suppliers x),
q_products AS (SELECT count(*) AS n, count(*) FILTER (WHERE (product_id IS NULL) OR (product_name IS NULL) OR (category IS NULL) OR (supplier_id IS NULL) OR (base_price IS NULL) OR (current_price IS NULL) OR (cost_price IS NULL) OR (coalesce(length(product_name) > 200, false)) OR (coalesce(length(category) > 100, false)) OR (coalesce(length(sub_category) > 100, false)) OR (EXISTS (SELECT 1 FROM s2_products d WHERE d.product_id = x.product_id GROUP BY d.product_id HAVING count(*) > 1)) OR ((x.supplier_id IS NOT NULL AND x.supplier_id NOT IN (SELECT supplier_id FROM s2_suppliers WHERE supplier_id IS NOT NULL)))) AS bad FROM s2_products x),
q_order_headers AS (SELECT count(*) AS n, count(*) FILTER (WHERE (order_id IS NULL) OR (customer_id IS NULL) OR (order_date IS NULL) OR (total_amount IS NULL) OR (coalesce(length(order_status) > 20, false)) OR (coalesce(order_status NOT IN ('Pending', 'Processing', 'Shipped', 'Delivered', 'Cancelled', 'Returned'), false)) OR (coalesce(length(payment_method) > 50, false)) OR (coalesce(length(shipping_country) > 50, false)) OR (EXISTS (SELECT 1 FROM s2_order_headers d WHERE d.order_id = x.order_id AND d.loaded_at = x.loaded_at GROUP BY d.order_id, d.loaded_at HAVING count(*) > 1)) OR ((x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM s2_customers WHERE customer_id IS NOT NULL)))) AS bad FROM s2_order_headers x),
q_order_items AS (SELECT count(*) AS n, count(*) FILTER (WHERE (order_item_id IS NULL) OR (order_id IS NULL) OR (product_id IS NULL) OR (quantity IS NULL) OR (unit_price IS NULL) OR (EXISTS (SELECT 1 FROM s2_order_items d WHERE d.order_item_id = x.order_item_id GROUP BY d.order_item_id HAVING count(*) > 1)) OR ((x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM s2_order_headers WHERE order_id IS NOT NULL))) OR ((x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT product_id FROM s2_products WHERE product_id IS NOT NULL)))) AS bad FROM s2_order_items x),
q_inventory AS (SELECT count(*) AS n, count(*) FILTER (WHERE (inventory_id IS NULL) OR (product_id IS NULL) OR (warehouse_location IS NULL) OR (quantity_on_hand IS NULL) OR (reorder_level IS NULL) OR (reorder_quantity IS NULL) OR (coalesce(length(warehouse_location) > 100, false)) OR (EXISTS (SELECT 1 FROM s2_inventory d WHERE d.inventory_id = x.inventory_id GROUP BY d.inventory_id HAVING count(*) > 1)) OR ((x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT product_id FROM s2_products WHERE product_id IS NOT NULL)))) AS bad FROM s2_inventory x),
q_inventory_transactions AS (SELECT count(*) AS n, count(*) FILTER (WHERE (transaction_id IS NULL) OR (product_id IS NULL) OR (quantity IS NULL) OR (coalesce(length(transaction_type) > 20, false)) OR (coalesce(transaction_type NOT IN ('Purchase', 'Sale', 'Return', 'Adjustment'), false)) OR (coalesce(length(notes) > 500, false)) OR (EXISTS (SELECT 1 FROM s2_inventory_transactions d WHERE d.transaction_id = x.transaction_id GROUP BY d.transaction_id HAVING count(*) > 1)) OR ((x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT product_id FROM s2_products WHERE product_id IS NOT NULL))) OR ((x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM s2_order_headers WHERE order_id IS NOT NULL)))) AS bad FROM s2_inventory_transactions x),
q_product_reviews AS (SELECT count(*) AS n, count(*) FILTER (WHERE (review_id IS NULL) OR (product_id IS NULL) OR (customer_id IS NULL) OR (coalesce(length(review_text) > 2000, false)) OR (coalesce(rating < 1 OR rating > 5, false)) OR (EXISTS (SELECT 1 FROM s2_product_reviews d WHERE d.review_id = x.review_id GROUP BY d.review_id HAVING count(*) > 1)) OR ((x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT product_id FROM s2_products WHERE product_id IS NOT NULL))) OR ((x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM s2_customers WHERE customer_id IS NOT NULL)))) AS bad FROM s2_product_reviews x),
q_price_history AS (SELECT count(*) AS n, count(*) FILTER (WHERE (price_history_id IS NULL) OR (product_id IS NULL) OR (price IS NULL) OR (effective_date IS NULL) OR (coalesce(length(change_reason) > 200, false)) OR (EXISTS (SELECT 1 FROM s2_price_history d WHERE d.price_history_id = x.price_history_id GROUP BY d.price_history_id HAVING count(*) > 1)) OR ((x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT product_id FROM s2_products WHERE product_id IS NOT NULL)))) AS bad FROM s2_price_history x)
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers)::BIGINT AS rows_read, ((SELECT count(*) FROM customers) - q.n)::BIGINT AS rows_merged, q.bad::BIGINT AS rows_quarantined, (q.n - q.bad)::BIGINT AS rows_loaded FROM q_customers q
UNION ALL SELECT 'suppliers' AS table_name, (SELECT count(*) FROM suppliers)::BIGINT AS rows_read, ((SELECT count(*) FROM suppliers) - q.n)::BIGINT AS rows_merged, q.bad::BIGINT AS rows_quarantined, (q.n - q.bad)::BIGINT AS rows_loaded FROM q_suppliers q
UNION ALL SELECT 'products' AS table_name, (SELECT count(*) FROM products)::BIGINT AS rows_read, ((SELECT count(*) FROM products) - q.n)::BIGINT AS rows_merged, q.bad::BIGINT AS rows_quarantined, (q.n - q.bad)::BIGINT AS rows_loaded FROM q_products q
UNION ALL SELECT 'order_headers' AS table_name, (SELECT count(*) FROM order_headers)::BIGINT AS rows_read, ((SELECT count(*) FROM order_headers) - q.n)::BIGINT AS rows_merged, q.bad::BIGINT AS rows_quarantined, (q.n - q.bad)::BIGINT AS rows_loaded FROM q_order_headers q
UNION ALL SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items)::BIGINT AS rows_read, ((SELECT count(*) FROM order_items) - q.n)::BIGINT AS rows_merged, q.bad::BIGINT AS rows_quarantined, (q.n - q.bad)::BIGINT AS rows_loaded FROM q_order_items q
UNION ALL SELECT 'inventory' AS table_name, (SELECT count(*) FROM inventory)::BIGINT AS rows_read, ((SELECT count(*) FROM inventory) - q.n)::BIGINT AS rows_merged, q.bad::BIGINT AS rows_quarantined, (q.n - q.bad)::BIGINT AS rows_loaded FROM q_inventory q
UNION ALL SELECT 'inventory_transactions' AS table_name, (SELECT count(*) FROM inventory_transactions)::BIGINT AS rows_read, ((SELECT count(*) FROM inventory_transactions) - q.n)::BIGINT AS rows_merged, q.bad::BIGINT AS rows_quarantined, (q.n - q.bad)::BIGINT AS rows_loaded FROM q_inventory_transactions q
UNION ALL SELECT 'product_reviews' AS table_name, (SELECT count(*) FROM product_reviews)::BIGINT AS rows_read, ((SELECT count(*) FROM product_reviews) - q.n)::BIGINT AS rows_merged, q.bad::BIGINT AS rows_quarantined, (q.n - q.bad)::BIGINT AS rows_loaded FROM q_product_reviews q
UNION ALL SELECT 'price_history' AS table_name, (SELECT count(*) FROM price_history)::BIGINT AS rows_read, ((SELECT count(*) FROM price_history) - q.n)::BIGINT AS rows_merged, q.bad::BIGINT AS rows_quarantined, (q.n - q.bad)::BIGINT AS rows_loaded FROM q_price_history q

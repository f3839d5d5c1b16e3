-- Per-column profile of order_headers (timestamps here have whole seconds).
SELECT 'order_id' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS null_count, count(DISTINCT order_id)::BIGINT AS distinct_count, min(order_id)::VARCHAR AS min_value, max(order_id)::VARCHAR AS max_value, count(DISTINCT order_id)::DOUBLE / count(*) AS selectivity FROM order_headers
UNION ALL SELECT 'customer_id' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_count, count(DISTINCT customer_id)::BIGINT AS distinct_count, min(customer_id)::VARCHAR AS min_value, max(customer_id)::VARCHAR AS max_value, count(DISTINCT customer_id)::DOUBLE / count(*) AS selectivity FROM order_headers
UNION ALL SELECT 'order_date' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE order_date IS NULL)::BIGINT AS null_count, count(DISTINCT order_date)::BIGINT AS distinct_count, strftime(min(order_date), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(order_date), '%Y-%m-%d %H:%M:%S') AS max_value, count(DISTINCT order_date)::DOUBLE / count(*) AS selectivity FROM order_headers
UNION ALL SELECT 'total_amount' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE total_amount IS NULL)::BIGINT AS null_count, count(DISTINCT total_amount)::BIGINT AS distinct_count, min(total_amount)::VARCHAR AS min_value, max(total_amount)::VARCHAR AS max_value, count(DISTINCT total_amount)::DOUBLE / count(*) AS selectivity FROM order_headers
UNION ALL SELECT 'shipping_cost' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE shipping_cost IS NULL)::BIGINT AS null_count, count(DISTINCT shipping_cost)::BIGINT AS distinct_count, min(shipping_cost)::VARCHAR AS min_value, max(shipping_cost)::VARCHAR AS max_value, count(DISTINCT shipping_cost)::DOUBLE / count(*) AS selectivity FROM order_headers
UNION ALL SELECT 'tax_amount' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE tax_amount IS NULL)::BIGINT AS null_count, count(DISTINCT tax_amount)::BIGINT AS distinct_count, min(tax_amount)::VARCHAR AS min_value, max(tax_amount)::VARCHAR AS max_value, count(DISTINCT tax_amount)::DOUBLE / count(*) AS selectivity FROM order_headers
UNION ALL SELECT 'order_status' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE order_status IS NULL)::BIGINT AS null_count, count(DISTINCT order_status)::BIGINT AS distinct_count, min(order_status)::VARCHAR AS min_value, max(order_status)::VARCHAR AS max_value, count(DISTINCT order_status)::DOUBLE / count(*) AS selectivity FROM order_headers
UNION ALL SELECT 'payment_method' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE payment_method IS NULL)::BIGINT AS null_count, count(DISTINCT payment_method)::BIGINT AS distinct_count, min(payment_method)::VARCHAR AS min_value, max(payment_method)::VARCHAR AS max_value, count(DISTINCT payment_method)::DOUBLE / count(*) AS selectivity FROM order_headers
UNION ALL SELECT 'shipping_country' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE shipping_country IS NULL)::BIGINT AS null_count, count(DISTINCT shipping_country)::BIGINT AS distinct_count, min(shipping_country)::VARCHAR AS min_value, max(shipping_country)::VARCHAR AS max_value, count(DISTINCT shipping_country)::DOUBLE / count(*) AS selectivity FROM order_headers
UNION ALL SELECT 'loaded_at' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE loaded_at IS NULL)::BIGINT AS null_count, count(DISTINCT loaded_at)::BIGINT AS distinct_count, strftime(min(loaded_at), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(loaded_at), '%Y-%m-%d %H:%M:%S') AS max_value, count(DISTINCT loaded_at)::DOUBLE / count(*) AS selectivity FROM order_headers

-- Every current order with its distinct lines, and the month it is stored in.
SELECT date_trunc('month', order_date)::DATE AS order_month, o.*, i.* EXCLUDE (order_id)
FROM (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1) o
LEFT JOIN (SELECT DISTINCT * FROM order_items) i USING (order_id)

-- Distinct customers on any order row.
SELECT DISTINCT customer_id FROM order_headers

-- Order rows with 2025-01-01 <= order_date < 2025-04-01.
SELECT * FROM order_headers
WHERE order_date >= TIMESTAMP '2025-01-01 00:00:00' AND order_date < TIMESTAMP '2025-04-01 00:00:00'

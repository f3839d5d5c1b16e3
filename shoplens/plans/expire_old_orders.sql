-- Order rows kept by a 730-day retention at 2026-02-17: order dates from 2024-02-18.
SELECT * FROM order_headers WHERE order_date::DATE >= DATE '2024-02-18'

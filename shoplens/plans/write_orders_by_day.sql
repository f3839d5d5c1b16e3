-- Every order row with its order date.
SELECT *, order_date::DATE AS order_day FROM order_headers

-- The ingested feed: every order row once per occurrence.
SELECT * FROM order_headers

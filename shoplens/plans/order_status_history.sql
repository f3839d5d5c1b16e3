-- Every version of every order with the time until the next one.
WITH versions AS (
    SELECT order_id, loaded_at,
           min(CASE lower(trim(order_status))
                   WHEN 'pending' THEN 'Pending' WHEN 'processing' THEN 'Processing' WHEN 'shipped' THEN 'Shipped'
                   WHEN 'delivered' THEN 'Delivered' WHEN 'cancelled' THEN 'Cancelled' WHEN 'returned' THEN 'Returned'
                   ELSE order_status END) AS order_status
    FROM order_headers GROUP BY ALL
)
SELECT order_id, row_number() OVER w AS version, order_status, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to,
       date_sub('second', loaded_at, lead(loaded_at) OVER w) AS seconds_in_status
FROM versions WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at)

-- The ten most recent current orders.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers
    ) WHERE rn = 1
)
SELECT rank::INTEGER AS rank, * EXCLUDE (rank)
FROM (SELECT row_number() OVER (ORDER BY order_date DESC, order_id DESC) AS rank, * FROM cur)
WHERE rank <= 10

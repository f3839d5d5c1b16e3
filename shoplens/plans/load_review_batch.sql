-- The review table after the batch is loaded at 2026-02-17 00:00:00.
WITH b AS (
    SELECT ImportLine, ReviewID, ProductID, CustomerID, ReviewText, nullif(trim(Rating, ' '), '') AS rating,
           nullif(trim(ReviewDate, ' '), '') AS d, nullif(trim(IsVerifiedPurchase, ' '), '') AS flag
    FROM review_imports
),
good AS (
    SELECT * FROM b
    WHERE (rating IS NULL OR rating IN ('1', '2', '3', '4', '5'))
      AND (d IS NULL OR (regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(d, '%Y-%m-%d %H:%M:%S') IS NOT NULL))
      AND (flag IS NULL OR flag IN ('0', '1')) AND (ReviewText IS NULL OR length(ReviewText) <= 2000)
      AND ProductID IN (SELECT product_id FROM products) AND CustomerID IN (SELECT customer_id FROM customers)
      AND ReviewID NOT IN (SELECT review_id FROM product_reviews)
    QUALIFY row_number() OVER (PARTITION BY ReviewID ORDER BY ImportLine) = 1
)
SELECT * FROM product_reviews
UNION ALL
SELECT ReviewID, ProductID, CustomerID, rating::BIGINT, ReviewText,
       coalesce(try_strptime(d, '%Y-%m-%d %H:%M:%S'), TIMESTAMP '2026-02-17 00:00:00'), coalesce(flag = '1', false)
FROM good

-- Review metrics of the last twelve months (since 2025-02-17) per active supplier.
WITH r AS (
    SELECT p.supplier_id, v.rating
    FROM product_reviews v JOIN products p USING (product_id)
    WHERE v.review_date >= TIMESTAMP '2025-02-17 00:00:00'
),
agg AS (
    SELECT supplier_id, sum(rating)::HUGEINT AS rs, count(rating) AS rn, count(*) AS total,
           count(*) FILTER (WHERE rating >= 4) AS pos
    FROM r GROUP BY supplier_id
)
SELECT s.supplier_id, coalesce(CASE WHEN rn > 0 THEN rs // rn END, 0)::BIGINT AS avg_product_rating,
       coalesce(total, 0)::BIGINT AS total_reviews,
       (CASE WHEN total > 0 THEN (2 * pos * 10000 + total) // (2 * total) END::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS positive_review_pct
FROM suppliers s LEFT JOIN agg USING (supplier_id)
WHERE s.is_active

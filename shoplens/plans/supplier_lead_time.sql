-- Mean days from purchase to last restock over every (inventory row, purchase) pair, per active supplier.
WITH purchases AS (
    SELECT DISTINCT * FROM inventory_transactions WHERE lower(trim(transaction_type)) = 'purchase'
),
pairs AS (
    SELECT p.supplier_id, date_diff('day', t.transaction_date::DATE, i.last_restocked::DATE) AS d
    FROM inventory i JOIN purchases t USING (product_id) JOIN products p USING (product_id)
    WHERE i.last_restocked IS NOT NULL AND t.transaction_date IS NOT NULL
),
agg AS (SELECT supplier_id, sum(d)::HUGEINT AS s, count(*) AS n FROM pairs GROUP BY supplier_id)
SELECT s.supplier_id, s.supplier_name, s.country AS supplier_country, s.rating AS supplier_rating,
       (CASE WHEN n > 0 THEN a.s // n END)::BIGINT AS avg_lead_time_days
FROM suppliers s LEFT JOIN agg a USING (supplier_id)
WHERE s.is_active

-- Each price since 2025-02-17 paired with its successor within the product.
WITH r AS (
    SELECT *, lead(price) OVER w AS new_price, lead(effective_date) OVER w AS new_date
    FROM price_history WHERE effective_date >= TIMESTAMP '2025-02-17 00:00:00'
    WINDOW w AS (PARTITION BY product_id ORDER BY effective_date, price_history_id)
)
SELECT price_history_id, product_id, price AS old_price, new_price, effective_date AS old_price_date, new_date AS new_price_date,
       date_diff('day', effective_date::DATE, new_date::DATE)::INTEGER AS days_at_old_price,
       (CASE WHEN price <> 0 THEN sign((new_price - price) * 100) * sign(price)
             * ((2 * abs(((new_price - price) * 100)::HUGEINT) * 10000 + abs((price * 100)::HUGEINT)) // (2 * abs((price * 100)::HUGEINT))) END
        ::DECIMAL(38,0) * 0.01)::DECIMAL(12,2) AS price_change_pct
FROM r WHERE new_date IS NOT NULL

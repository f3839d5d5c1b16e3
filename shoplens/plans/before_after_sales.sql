-- Fulfilled units, revenue and orders before and after each price change since 2025-02-17.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers
    ) WHERE rn = 1
),
r AS (
    SELECT *, lead(price) OVER w AS new_price, lead(effective_date) OVER w AS new_date
    FROM price_history WHERE effective_date >= TIMESTAMP '2025-02-17 00:00:00'
    WINDOW w AS (PARTITION BY product_id ORDER BY effective_date, price_history_id)
),
iv AS (
    SELECT price_history_id, product_id, price AS p0, new_price AS p1, effective_date AS lo, new_date AS mid,
           date_diff('day', effective_date::DATE, new_date::DATE) AS d,
           new_date + to_days(date_diff('day', effective_date::DATE, new_date::DATE)::INTEGER) AS hi
    FROM r WHERE new_date IS NOT NULL
),
lines AS (
    SELECT DISTINCT i.*, o.order_date FROM order_items i JOIN cur o USING (order_id)
    WHERE lower(trim(o.order_status)) IN ('shipped', 'delivered')
),
ba AS (
    SELECT iv.price_history_id,
           coalesce(sum(l.quantity) FILTER (WHERE l.order_date >= iv.lo AND l.order_date < iv.mid), 0) AS u0,
           coalesce(sum(coalesce((l.line_total * 100)::HUGEINT * 10000,
                                 l.quantity::HUGEINT * (l.unit_price * 100)::HUGEINT * (10000 - (coalesce(l.discount, 0) * 100)::HUGEINT)))
                    FILTER (WHERE l.order_date >= iv.lo AND l.order_date < iv.mid), 0) AS r6,
           count(DISTINCT l.order_id) FILTER (WHERE l.order_date >= iv.lo AND l.order_date < iv.mid) AS o0,
           coalesce(sum(l.quantity) FILTER (WHERE l.order_date >= iv.mid AND l.order_date < iv.hi), 0) AS u1,
           count(DISTINCT l.order_id) FILTER (WHERE l.order_date >= iv.mid AND l.order_date < iv.hi) AS o1
    FROM iv LEFT JOIN lines l ON l.product_id = iv.product_id AND l.order_date >= iv.lo AND l.order_date < iv.hi
    GROUP BY iv.price_history_id
),
e AS (
    SELECT iv.*, ba.u0::HUGEINT AS u0, ba.u1::HUGEINT AS u1, ba.o0, ba.o1,
           sign(ba.r6) * ((2 * abs(ba.r6) + 10000) // 20000) AS rev_c,
           (iv.p0 * 100)::HUGEINT AS p0c, (iv.p1 * 100)::HUGEINT AS p1c
    FROM iv JOIN ba USING (price_history_id)
),
est AS (
    SELECT *, (u1 - u0) * p0c AS en, u0 * (p1c - p0c) AS ed,
           (u0 <> 0 AND p0c <> 0 AND p1c <> p0c) AS known
    FROM e WHERE d >= 7
)
SELECT price_history_id, u0::BIGINT AS units_at_old_price, (rev_c::DECIMAL(38,0) * 0.01)::DECIMAL(18,2) AS revenue_at_old_price,
       o0::BIGINT AS orders_at_old_price, u1::BIGINT AS units_at_new_price, o1::BIGINT AS orders_at_new_price
FROM e

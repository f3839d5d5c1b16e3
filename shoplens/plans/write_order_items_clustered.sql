-- Order lines as stored, repeats kept.
SELECT * FROM order_items

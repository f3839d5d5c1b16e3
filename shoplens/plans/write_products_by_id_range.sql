-- Products with their fixed-width id bucket (0..1000000 by 10000; NULL outside).
SELECT *, CASE WHEN product_id >= 0 AND product_id < 1000000 THEN product_id // 10000 END::BIGINT AS id_bucket FROM products

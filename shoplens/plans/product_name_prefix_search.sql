-- Products whose name starts with the first four characters of the smallest-id product's name.
SELECT product_id, product_name FROM products
WHERE starts_with(product_name, (SELECT substr(product_name, 1, 4) FROM products ORDER BY product_id LIMIT 1))

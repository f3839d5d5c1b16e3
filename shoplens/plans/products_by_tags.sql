-- Products tagged 'eco' or 'gift'.
SELECT product_id, tags FROM products WHERE list_has_any(tags, ['eco', 'gift'])

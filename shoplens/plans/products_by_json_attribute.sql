-- Products whose JSON metadata holds the string 'black' at $.color (malformed or missing never match).
SELECT product_id, json_extract_string(metadata, '$.color') AS attribute_value
FROM (SELECT * FROM products WHERE json_valid(metadata))
WHERE json_type(metadata, '$.color') = 'VARCHAR' AND json_extract_string(metadata, '$.color') = 'black'

-- Products with the text that their keys start with.
SELECT *, regexp_replace(key_template, '[^_]*$', '') AS key_prefix FROM blend_products

SELECT *, row_number() OVER (PARTITION BY product ORDER BY score, item_id, candidate_id) AS sort_no
FROM blend_all_products

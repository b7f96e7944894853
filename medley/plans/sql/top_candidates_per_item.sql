SELECT *,
       row_number() OVER (PARTITION BY product, item_id
                          ORDER BY score DESC, candidate_id)::INT AS rank
FROM blend_all_products
WHERE score > 0
QUALIFY rank <= 200

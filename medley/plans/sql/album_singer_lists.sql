SELECT product, entity_class, item_id, key_prefix || item_id AS store_key,
       list(struct_pack(candidate_id, score) ORDER BY score DESC, candidate_id)[:200] AS members,
       greatest(count(*) - 200, 0) AS cut
FROM blend_all_products JOIN keyed_products USING (product)
WHERE score > 0 AND entity_class IN ('album', 'singer')
GROUP BY product, entity_class, item_id, key_prefix

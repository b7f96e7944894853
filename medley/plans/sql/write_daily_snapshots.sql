SELECT product, DATE '2025-03-31' AS run_date, item_id, key_prefix || item_id AS store_key,
       count(*) AS members,
       count(*) FILTER (score > 0) AS positive_members,
       first(candidate_id ORDER BY score DESC, candidate_id) AS best_candidate,
       max(score) AS best_score
FROM blend_all_products JOIN keyed_products USING (product)
GROUP BY product, item_id, key_prefix

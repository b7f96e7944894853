WITH loaded AS (
    SELECT key_prefix || item_id AS store_key, model_id, item_id, candidate_id, score
    FROM best_scores JOIN classed_models USING (model_id)
    WHERE store_type = 'zset'
    QUALIFY model_id = max(model_id) OVER (PARTITION BY key_prefix || item_id)
)
SELECT store_key, model_id, item_id, store_key IN (SELECT store_key FROM store_dump) AS replaced,
       count(*) AS members, sum(score) AS score_sum,
       first(candidate_id ORDER BY score DESC, candidate_id) AS best_candidate
FROM loaded
GROUP BY store_key, model_id, item_id

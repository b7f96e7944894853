WITH delivered AS (
    SELECT model_id, item_id, candidate_id, score
    FROM best_scores
    JOIN classed_models USING (model_id)
    JOIN catalog_items USING (entity_class, item_id)
    WHERE store_type = 'zset'
), judged AS (
    SELECT model_id, item_id,
           CASE WHEN s.score IS NULL THEN 'missing'
                WHEN d.score IS NULL THEN 'extra'
                WHEN abs(d.score - s.score) > 1e-12 THEN 'changed'
                ELSE 'matching' END AS verdict
    FROM delivered d FULL JOIN fetch_model_lists s USING (model_id, item_id, candidate_id)
)
SELECT model_id, count(DISTINCT item_id) AS lists,
       lists - count(DISTINCT item_id) FILTER (verdict <> 'matching') AS lists_in_sync,
       lists - count(DISTINCT item_id) FILTER (verdict <> 'missing') AS lists_not_stored,
       count(*) FILTER (verdict = 'matching') AS matching,
       count(*) FILTER (verdict = 'changed') AS changed,
       count(*) FILTER (verdict = 'missing') AS missing,
       count(*) FILTER (verdict = 'extra') AS extra
FROM judged
GROUP BY model_id

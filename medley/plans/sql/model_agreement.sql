WITH scored AS (
    SELECT model_id, entity_class, item_id, candidate_id, score,
           count(*) OVER (PARTITION BY model_id) AS pairs
    FROM best_scores JOIN classed_models USING (model_id)
), items AS (
    SELECT DISTINCT model_id, entity_class, item_id FROM scored
), by_item AS (
    SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS shared_items
    FROM items a JOIN items b USING (entity_class, item_id)
    GROUP BY ALL
), by_pair AS (
    SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS shared_pairs,
           count(*) / (any_value(a.pairs + b.pairs) - count(*)) AS overlap,
           if(count(DISTINCT a.score) > 1 AND count(DISTINCT b.score) > 1,
              corr(a.score, b.score), NULL) AS correlation
    FROM scored a JOIN scored b USING (entity_class, item_id, candidate_id)
    WHERE a.model_id < b.model_id
    GROUP BY ALL
)
SELECT * FROM by_item JOIN by_pair USING (model_a, model_b)

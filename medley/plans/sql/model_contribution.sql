WITH amounts AS (
    SELECT product, model_id, sum(w.score * weight / total_weight) AS amount,
           count(*) OVER (PARTITION BY product, item_id, candidate_id) AS models
    FROM weighted_scores w JOIN top_candidates_per_item USING (product, item_id, candidate_id)
    GROUP BY product, item_id, candidate_id, model_id
), totals AS (
    SELECT product, sum(score) AS published FROM top_candidates_per_item GROUP BY ALL
)
SELECT product, model_id, count(*) AS rows_scored, count(*) FILTER (models = 1) AS rows_alone,
       sum(amount) AS contribution, sum(amount) / any_value(published) AS share
FROM amounts JOIN totals USING (product)
GROUP BY ALL

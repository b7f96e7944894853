WITH bounded AS (
    SELECT *, min(score) OVER list AS lowest, max(score) OVER list AS highest
    FROM weighted_scores
    WINDOW list AS (PARTITION BY model_id, item_id)
)
SELECT product, item_id, candidate_id,
       sum(weight * if(highest = lowest, 1, (score - lowest) / (highest - lowest)))
           / any_value(total_weight) AS score
FROM bounded
GROUP BY ALL

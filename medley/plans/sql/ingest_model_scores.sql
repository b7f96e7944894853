WITH judged AS (
    SELECT *, CASE
        WHEN model_id NOT IN (SELECT model_id FROM model_registry) THEN 'unknown_model'
        WHEN item_id IS NULL OR candidate_id IS NULL THEN 'missing_id'
        WHEN isfinite(score) IS NOT TRUE THEN 'bad_score'
        WHEN row_number() OVER best_first = 1 THEN 'accepted'
        ELSE 'superseded' END AS verdict
    FROM model_scores
    WINDOW best_first AS (PARTITION BY model_id, item_id, candidate_id
                          ORDER BY isfinite(score) IS NOT TRUE, score DESC)
)
SELECT model_id, count(*) AS rows_read,
       count(*) FILTER (verdict = 'unknown_model') AS unknown_model,
       count(*) FILTER (verdict = 'missing_id') AS missing_id,
       count(*) FILTER (verdict = 'bad_score') AS bad_score,
       count(*) FILTER (verdict = 'superseded') AS superseded,
       count(*) FILTER (verdict = 'accepted') AS accepted,
       count(DISTINCT item_id) FILTER (verdict = 'accepted') AS lists,
       coalesce(sum(score) FILTER (verdict = 'accepted'), 0) AS score_sum
FROM judged
GROUP BY model_id

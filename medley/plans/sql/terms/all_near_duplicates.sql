-- Every pair of near-duplicate lists. The job may miss a few of them.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY model_id, item_id) AS size
    FROM best_scores
    QUALIFY size >= 10
)
SELECT model_id, a.item_id AS item_a, b.item_id AS item_b, count(*) AS shared,
       count(*) / (any_value(a.size + b.size) - count(*)) AS similarity
FROM members a JOIN members b USING (model_id, candidate_id)
WHERE a.item_id < b.item_id
GROUP BY ALL
HAVING similarity >= 0.8

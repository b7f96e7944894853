WITH placed AS (
    SELECT *, rank() OVER (PARTITION BY product, entry_no, item_id ORDER BY score DESC) AS place
    FROM weighted_scores
)
SELECT product, item_id, candidate_id, sum(weight / (60 + place)) / any_value(total_weight) AS score
FROM placed
GROUP BY ALL

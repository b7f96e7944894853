-- The highest score of each model for each pair.
SELECT model_id, item_id, candidate_id, max(score) AS score FROM usable_scores GROUP BY ALL

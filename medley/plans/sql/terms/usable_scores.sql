-- Deliveries with both ids and a finite score.
SELECT * FROM model_scores
WHERE item_id IS NOT NULL AND candidate_id IS NOT NULL AND isfinite(score)

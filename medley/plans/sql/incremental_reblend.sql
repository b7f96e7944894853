WITH earlier AS (
    SELECT model_id, item_id, candidate_id, max(score) AS score
    FROM usable_scores
    WHERE loaded_at < TIMESTAMPTZ '2025-03-30 00:00:00+00'
    GROUP BY ALL
), old_blend AS (
    SELECT product, item_id, candidate_id,
           sum(weight * score ORDER BY entry_no) / any_value(total_weight) AS old_score
    FROM earlier
    JOIN contributing_entries USING (model_id)
    JOIN catalog_items USING (entity_class, item_id)
    GROUP BY ALL
)
SELECT product, item_id, candidate_id, old_score, score AS new_score
FROM blend_all_products LEFT JOIN old_blend USING (product, item_id, candidate_id)
WHERE old_score IS NULL OR abs(score - old_score) > 1e-12

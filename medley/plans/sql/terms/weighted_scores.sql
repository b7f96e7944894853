-- One row per contributing entry and catalog pair that its model scores.
SELECT *
FROM best_scores
JOIN contributing_entries USING (model_id)
JOIN catalog_items USING (entity_class, item_id)

-- The weights that count in the blend of each sound product, and the product's total weight.
WITH entries AS (
    SELECT product, entry_no, model_id, entity_class, m.key_template, coalesce(weight, 1) AS weight
    FROM blend_weights
    JOIN blend_products p USING (product)
    LEFT JOIN model_registry m USING (model_id)
), sound AS (
    SELECT product, sum(weight) AS total_weight
    FROM entries
    GROUP BY product
    HAVING bool_and(key_template IS NOT NULL AND isfinite(weight) AND weight >= 0)
)
SELECT product, entity_class, entry_no, model_id, weight, total_weight
FROM entries JOIN sound USING (product)
WHERE weight > 0 AND ends_with(key_template, entity_class || 'id')

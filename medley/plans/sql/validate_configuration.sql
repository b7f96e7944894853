WITH entries AS (
    SELECT product, entity_class, model_id, m.key_template, coalesce(weight, 1) AS weight
    FROM blend_weights
    JOIN blend_products USING (product)
    LEFT JOIN model_registry m USING (model_id)
), of_products(subject, problem) AS (
    SELECT product, 'unknown_class' FROM blend_products
    WHERE entity_class NOT IN ('song', 'album', 'singer')
    UNION SELECT product, 'unknown_model' FROM entries WHERE key_template IS NULL
    UNION SELECT product, 'bad_weight' FROM entries WHERE weight < 0 OR NOT isfinite(weight)
    UNION SELECT product, 'no_weight' FROM blend_products
    WHERE product NOT IN (SELECT product FROM entries WHERE isfinite(weight) AND weight > 0)
    UNION SELECT product, 'class_mismatch' FROM entries
    WHERE NOT ends_with(key_template, entity_class || 'id')
    UNION SELECT product, 'no_scores' FROM entries
    WHERE model_id NOT IN (SELECT model_id FROM usable_scores)
    UNION SELECT product, 'source_clash' FROM blend_products p
    WHERE source IN (SELECT source FROM model_registry)
       OR source IN (SELECT source FROM blend_products o WHERE o.product <> p.product)
    UNION SELECT product, 'unknown_rerank' FROM blend_products WHERE rerank_mode NOT IN (1, 2)
), of_experiments(subject, problem) AS (
    SELECT experiment, 'unknown_product' FROM experiment_arms
    WHERE product NOT IN (SELECT product FROM blend_products)
    UNION SELECT experiment, 'bad_rate' FROM experiment_arms
    WHERE regexp_full_match(rate, '[0-9]{1,9}') IS NOT TRUE
    UNION SELECT experiment, 'no_traffic' FROM experiment_arms
    GROUP BY experiment
    HAVING count(*) FILTER (regexp_full_match(rate, '[0-9]{1,9}') AND ltrim(rate, '0') <> '') = 0
)
SELECT 'product' AS kind, * FROM of_products
UNION ALL
SELECT 'experiment', * FROM of_experiments

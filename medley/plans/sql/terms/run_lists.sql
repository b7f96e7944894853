-- The blended list that each key gets from the daily run, ranked and uncapped.
WITH winners AS (
    SELECT key_prefix || item_id AS store_key, candidate_id, score
    FROM blend_all_products JOIN keyed_products USING (product)
    QUALIFY run_order = max(run_order) OVER (PARTITION BY key_prefix || item_id)
)
SELECT *, row_number() OVER (PARTITION BY store_key ORDER BY score DESC, candidate_id) AS rank
FROM winners

-- The key of every product for every catalog id of its class.
SELECT key_prefix || item_id AS store_key, product, entity_class, source, item_id,
       count(*) OVER same_key AS claims,
       run_order = max(run_order) OVER same_key AS wins
FROM keyed_products JOIN catalog_items USING (entity_class)
WINDOW same_key AS (PARTITION BY key_prefix || item_id)

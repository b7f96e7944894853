SELECT model_id, item_id, key_prefix || item_id AS store_key,
       CASE WHEN d.store_key IS NULL THEN 'missing'
            WHEN d.store_type = 'string' THEN 'found'
            ELSE 'wrong_type' END AS status,
       CASE WHEN d.store_type = 'string' THEN d.text_value END AS text_value
FROM classed_models m
JOIN catalog_items USING (entity_class)
LEFT JOIN store_dump d ON d.store_key = key_prefix || item_id
WHERE m.store_type = 'string'

WITH members AS (
    SELECT model_id, item_id, store_key, unnest(d.members, recursive := true)
    FROM classed_models m
    JOIN catalog_items USING (entity_class)
    JOIN store_dump d ON store_key = key_prefix || item_id
    WHERE m.store_type = 'zset' AND d.store_type = 'zset'
)
SELECT model_id, item_id, store_key, try(decode(member)) AS candidate_id, score
FROM members
WHERE candidate_id IS NOT NULL AND isfinite(score)

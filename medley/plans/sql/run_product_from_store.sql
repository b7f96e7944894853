WITH members AS (
    SELECT product, item_id, weight, total_weight, unnest(d.members, recursive := true)
    FROM contributing_entries e
    JOIN catalog_items USING (entity_class)
    JOIN model_registry m USING (model_id)
    JOIN store_dump d ON d.store_key = left(m.key_template, -length(entity_class) - 2) || item_id
    WHERE product = 'related_songs' AND d.store_type = 'zset'
), blended AS (
    SELECT key_prefix || item_id AS store_key, try(decode(member)) AS candidate_id,
           sum(weight * score) / any_value(total_weight) AS score
    FROM members JOIN keyed_products USING (product)
    WHERE isfinite(score)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY store_key ORDER BY score DESC, candidate_id)::INT AS rank,
       TIMESTAMPTZ '2025-04-30 00:00:00+00' AS expires_at
FROM blended
WHERE score > 0 AND candidate_id IS NOT NULL
QUALIFY rank <= 200

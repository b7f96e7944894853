WITH covers AS (
    SELECT model_id, item_id, c.item_id IS NOT NULL AS listed,
           count(*) OVER (PARTITION BY entity_class, item_id) AS models
    FROM (SELECT DISTINCT model_id, item_id FROM best_scores WHERE score > 0)
    JOIN classed_models USING (model_id)
    LEFT JOIN catalog_items c USING (entity_class, item_id)
), sizes AS (
    SELECT entity_class, count(*) AS n FROM catalog_items GROUP BY ALL
)
SELECT model_id, entity_class, coalesce(n, 0) AS catalog_items,
       count(*) FILTER (listed) AS covered_items,
       count(*) FILTER (listed AND models = 1) AS sole_items,
       count(*) FILTER (NOT listed) AS outside_items,
       covered_items / n AS coverage
FROM classed_models LEFT JOIN sizes USING (entity_class) LEFT JOIN covers USING (model_id)
GROUP BY model_id, entity_class, n

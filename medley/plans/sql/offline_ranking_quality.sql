WITH relevant AS (
    SELECT DISTINCT entity_class, item_id, candidate_id
    FROM feedback_log JOIN blend_products USING (source)
    WHERE action = 'click' AND item_id IS NOT NULL AND candidate_id IS NOT NULL
), items AS (
    SELECT product, item_id, count(*) AS r, count(rank) AS hits, min(rank) AS first_hit,
           coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM relevant
    JOIN blend_products USING (entity_class)
    LEFT JOIN (SELECT * FROM top_candidates_per_item WHERE rank <= 10)
        USING (product, item_id, candidate_id)
    GROUP BY ALL
)
SELECT product, count(item_id) AS judged_items, avg((hits > 0)::INT) AS hit_rate,
       avg(hits / r) AS recall, avg(if(hits = 0, 0, 1 / first_hit)) AS mrr,
       avg(gain / list_sum([1 / log2(i + 1) FOR i IN generate_series(1, least(r, 10))])) AS ndcg
FROM (SELECT DISTINCT product FROM top_candidates_per_item) LEFT JOIN items USING (product)
GROUP BY product

WITH cases AS (
    SELECT product, model_id AS left_out, sum(weight) AS lost_weight
    FROM contributing_entries
    GROUP BY product, model_id
    QUALIFY count(*) OVER (PARTITION BY product) > 1
), reblended AS (
    SELECT product, left_out, item_id, candidate_id,
           sum(weight * score ORDER BY entry_no) / any_value(total_weight - lost_weight) AS score
    FROM weighted_scores JOIN cases USING (product)
    WHERE model_id <> left_out
    GROUP BY ALL
), reduced AS (
    SELECT product, left_out, item_id,
           list(candidate_id ORDER BY score DESC, candidate_id)[:10] AS b
    FROM reblended
    WHERE score > 0
    GROUP BY ALL
), whole AS (
    SELECT product, item_id, list(candidate_id ORDER BY rank)[:10] AS a
    FROM top_candidates_per_item
    GROUP BY ALL
)
SELECT product, left_out AS model_id, count(a) AS pages, count(a) - count(b) AS pages_lost,
       count(*) FILTER (a[1] <> b[1]) AS best_changed,
       sum(len(list_intersect(a, coalesce(b, [])))) / sum(len(a)) AS kept_share
FROM cases LEFT JOIN whole USING (product) LEFT JOIN reduced USING (product, left_out, item_id)
GROUP BY ALL

WITH delivered AS (
    SELECT run_date, model_id, item_id, candidate_id, max(score) AS score
    FROM usable_scores
    JOIN (SELECT DATE '2025-03-25' + unnest([0, 1, 2]) AS run_date)
      ON loaded_at AT TIME ZONE 'UTC' < run_date
    GROUP BY ALL
), blended AS (
    SELECT product, run_date, item_id, candidate_id,
           sum(weight * score ORDER BY entry_no) / any_value(total_weight) AS score
    FROM delivered
    JOIN contributing_entries USING (model_id)
    JOIN catalog_items USING (entity_class, item_id)
    GROUP BY ALL
)
SELECT product, run_date, count(DISTINCT item_id) AS lists, count(*) AS members,
       count(*) FILTER (score > 0) AS positive_members, sum(score) AS score_sum
FROM blended
GROUP BY ALL

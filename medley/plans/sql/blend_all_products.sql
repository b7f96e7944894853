SELECT product, item_id, candidate_id,
       sum(weight * score ORDER BY entry_no) / any_value(total_weight) AS score
FROM weighted_scores
GROUP BY ALL

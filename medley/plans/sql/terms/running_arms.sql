-- The arms of valid experiments, with the sums of rates before and through each.
WITH arms AS (
    SELECT experiment, arm_no, a.product, source, p.product IS NOT NULL AS is_known,
           CASE WHEN regexp_full_match(rate, '[0-9]{1,9}') THEN rate::BIGINT END AS rate
    FROM experiment_arms a LEFT JOIN blend_products p ON a.product = p.product
)
SELECT experiment, arm_no, product, source, rate,
       sum(rate) OVER (whole ORDER BY arm_no) - rate AS lo,
       sum(rate) OVER (whole ORDER BY arm_no) AS hi,
       sum(rate) OVER whole AS total
FROM arms
WINDOW whole AS (PARTITION BY experiment)
QUALIFY bool_and(is_known AND rate IS NOT NULL) OVER whole AND total > 0

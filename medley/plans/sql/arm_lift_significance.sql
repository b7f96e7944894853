WITH rates AS (
    SELECT experiment, source, sum(c) / sum(v) AS r FROM viewers GROUP BY ALL
), spreads AS (
    SELECT experiment, source, r, count(*) AS n,
           n / nullif(n - 1, 0) * sum(pow(c - r * v, 2)) / pow(sum(v), 2) AS variance
    FROM viewers JOIN rates USING (experiment, source)
    GROUP BY experiment, source, r
), arms AS (
    SELECT experiment, arm_no, n, r, variance,
           arm_no = min(arm_no) OVER (PARTITION BY experiment) AS is_control
    FROM experiment_arms
    LEFT JOIN blend_products USING (product)
    LEFT JOIN spreads USING (experiment, source)
)
SELECT experiment, a.arm_no, coalesce(a.n, 0) AS users, a.r AS click_rate, c.r AS control_rate,
       CASE WHEN a.n > 1 AND c.n > 1 THEN a.r - c.r END AS difference,
       sqrt(a.variance + c.variance) AS std_error,
       abs(difference) > 1.96 * std_error AS significant
FROM arms a JOIN arms c USING (experiment)
WHERE c.is_control AND NOT a.is_control

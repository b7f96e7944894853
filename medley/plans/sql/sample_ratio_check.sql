WITH seen AS (
    SELECT experiment, arm_no, rate / total AS p, count(DISTINCT user_id) AS users,
           sum(users) OVER (PARTITION BY experiment) AS n
    FROM running_arms LEFT JOIN feedback_log USING (experiment, source)
    GROUP BY experiment, arm_no, p
)
SELECT experiment, arm_no, users, n * p AS expected_users,
       abs(users - n * p) > 3 * sqrt(n * p * (1 - p)) AS suspicious
FROM seen

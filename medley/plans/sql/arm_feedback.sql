WITH attributed AS (
    SELECT experiment, arm_no, user_id, action
    FROM logged_events JOIN running_arms USING (experiment, source)
    UNION ALL
    SELECT experiment, arm_no, user_id, action
    FROM logged_events JOIN assign_users_to_arms USING (experiment, user_id)
    WHERE source IS NULL
)
SELECT experiment, arm_no, product, count(DISTINCT user_id) AS users,
       count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'click') AS clicks,
       count(*) FILTER (action = 'purchase') AS purchases,
       clicks / nullif(views, 0) AS click_rate
FROM running_arms LEFT JOIN attributed USING (experiment, arm_no)
GROUP BY experiment, arm_no, product

WITH dated AS (
    SELECT *, event_day - min(event_day) OVER (PARTITION BY experiment, source, user_id) AS tenure
    FROM logged_events
    WHERE action IN ('view', 'click') AND experiment IS NOT NULL AND source IS NOT NULL
      AND user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT experiment, source, (tenure // 7 + 1)::INT AS week_no, count(DISTINCT user_id) AS users,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'click') AS clicks,
       clicks / nullif(views, 0) AS click_rate
FROM dated
GROUP BY 1, 2, 3

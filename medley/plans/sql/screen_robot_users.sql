WITH users AS (
    SELECT user_id, count(*) AS events, count(*) FILTER (action = 'view') AS views,
           count(*) FILTER (action = 'click') AS clicks
    FROM logged_events
    GROUP BY user_id
), compared AS (
    SELECT *, sum(views) OVER () - views AS other_views,
           sum(clicks) OVER () - clicks AS other_clicks
    FROM users
)
SELECT user_id, events, views, clicks, other_clicks / nullif(other_views, 0) AS others_rate,
       views >= 100 AND other_views > 0 AND 5 * clicks * other_views < other_clicks * views AS robot
FROM compared
WHERE user_id IS NOT NULL

SELECT experiment, source,
       date_trunc('hour', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'click') AS clicks,
       count(*) FILTER (action = 'purchase') AS purchases,
       clicks / nullif(views, 0) AS click_rate
FROM logged_events
WHERE action IN ('view', 'click', 'purchase') AND experiment IS NOT NULL AND source IS NOT NULL
  AND received_at <= event_time + INTERVAL 2 HOUR
GROUP BY 1, 2, 3

SELECT coalesce(nullif(concat_ws('+', if(grouping(event_day) = 0, 'event_day', NULL),
                                      if(grouping(source) = 0, 'source', NULL),
                                      if(grouping(platform) = 0, 'platform', NULL)), ''),
                'total') AS level,
       event_day, source, platform,
       count(*) FILTER (action = 'request') AS requests,
       count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'click') AS clicks,
       count(*) FILTER (action = 'purchase') AS purchases,
       count(DISTINCT user_id) AS users,
       sum(if(action = 'click' AND play_seconds > 0, play_seconds, 0))::BIGINT AS play_seconds
FROM logged_events
WHERE event_time IS NOT NULL
GROUP BY CUBE (event_day, source, platform)
HAVING count(*) > 0

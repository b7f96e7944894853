WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER in_time + INTERVAL 30 MINUTE AS is_break
    FROM logged_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW in_time AS (PARTITION BY user_id ORDER BY event_time, event_id)
), numbered AS (
    SELECT *, sum((is_break IS TRUE)::INT) OVER in_time AS session_no
    FROM marked
    WINDOW in_time AS (PARTITION BY user_id ORDER BY event_time, event_id)
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       count(*) FILTER (action = 'click') AS clicks,
       sum(if(action = 'click' AND play_seconds > 0, play_seconds, 0))::BIGINT AS play_seconds,
       first(source ORDER BY event_time, event_id) FILTER (source IS NOT NULL) AS first_source
FROM numbered
GROUP BY user_id, session_no

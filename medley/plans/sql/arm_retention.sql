WITH users AS (
    SELECT experiment, first(source ORDER BY event_time, event_id) AS source,
           min(event_day) AS first_day, list(DISTINCT event_day) AS days
    FROM logged_events e
    WHERE action = 'request' AND user_id IS NOT NULL AND experiment IS NOT NULL
      AND e.source IS NOT NULL AND event_time IS NOT NULL
    GROUP BY experiment, user_id
)
SELECT experiment, source, first_day, count(*) AS users,
       count(*) FILTER (list_contains(days, first_day + 1)) AS back_next_day,
       count(*) FILTER (len([d FOR d IN days IF d - first_day BETWEEN 1 AND 7]) > 0)
           AS back_within_week
FROM users
GROUP BY ALL

SELECT event_id,
       CASE WHEN event_time IS NULL THEN 'no_time'
            WHEN event_time > received_at THEN 'future_time'
            WHEN coalesce(action, '') NOT IN ('request', 'view', 'click', 'purchase')
                THEN 'unknown_action'
            WHEN item_id IS NULL OR (candidate_id IS NULL AND action <> 'request') THEN 'missing_id'
            ELSE 'accepted' END AS verdict,
       event_day,
       received_at > event_time + INTERVAL 2 HOUR AS late
FROM logged_events

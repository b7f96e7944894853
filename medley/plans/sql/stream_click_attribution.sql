SELECT c.event_id AS click_id, v.event_id AS view_id, v.source, v.slot,
       (epoch_us(c.event_time) - epoch_us(v.event_time)) / 1e6 AS delay_seconds
FROM logged_events c
LEFT JOIN (SELECT * FROM logged_events WHERE action = 'view') v
       ON v.request_id = c.request_id AND v.candidate_id = c.candidate_id
      AND v.event_time BETWEEN c.event_time - INTERVAL 30 MINUTE AND c.event_time
WHERE c.action = 'click' AND c.candidate_id IS NOT NULL AND c.event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY v.event_time DESC, v.event_id DESC) = 1

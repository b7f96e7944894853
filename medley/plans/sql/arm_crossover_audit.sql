WITH answers AS (
    SELECT experiment, user_id, product, e.source, event_time,
           e.source IS DISTINCT FROM p.source AS is_foreign
    FROM logged_events e
    JOIN assign_users_to_arms USING (experiment, user_id)
    JOIN blend_products p USING (product)
    WHERE action = 'request' AND e.source IS NOT NULL
)
SELECT experiment, user_id, product, count(*) AS requests,
       count(*) FILTER (is_foreign) AS foreign_requests,
       count(DISTINCT source) FILTER (is_foreign) AS foreign_sources,
       min(event_time) FILTER (is_foreign) AS first_foreign_at
FROM answers
GROUP BY ALL
HAVING foreign_requests > 0

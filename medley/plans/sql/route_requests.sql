WITH pages AS (
    SELECT store_key, count(*) AS members, list(candidate_id ORDER BY rank)[:10] AS page
    FROM ranked_members
    GROUP BY store_key
)
SELECT event_id, product, key_prefix || item_id AS store_key,
       coalesce(members, 0) AS members, coalesce(page, []) AS page
FROM logged_events
LEFT JOIN assign_users_to_arms USING (experiment, user_id)
LEFT JOIN keyed_products USING (product)
LEFT JOIN pages ON pages.store_key = key_prefix || item_id
WHERE action = 'request'

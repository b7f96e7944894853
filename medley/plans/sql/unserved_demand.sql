SELECT product, item_id,
       if(key_prefix || item_id IN (SELECT store_key FROM served_members), 'expired', 'absent')
           AS reason,
       count(*) AS requests, count(DISTINCT user_id) AS users, max(event_time) AS last_requested_at
FROM logged_events JOIN keyed_products USING (source)
WHERE action = 'request' AND item_id IS NOT NULL
  AND key_prefix || item_id NOT IN (SELECT store_key FROM live_members)
GROUP BY 1, 2, 3

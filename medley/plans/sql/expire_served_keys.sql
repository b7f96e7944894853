WITH alive AS (
    SELECT store_key, count(*) AS n, min(expires_at) AS next_expiry FROM live_members GROUP BY ALL
)
SELECT store_key, total - coalesce(n, 0) AS expired_members, coalesce(n, 0) AS live_members,
       next_expiry,
       CASE WHEN n IS NULL THEN 'expired'
            WHEN next_expiry IS NULL THEN 'no_expiry'
            WHEN next_expiry <= TIMESTAMPTZ '2025-04-07 00:00:00+00' THEN 'expiring'
            ELSE 'live' END AS status
FROM (SELECT store_key, count(*) AS total FROM served_members GROUP BY ALL)
LEFT JOIN alive USING (store_key)

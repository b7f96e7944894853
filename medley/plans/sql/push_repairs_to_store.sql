WITH sides AS (
    SELECT false AS is_new, * FROM live_members
    UNION ALL
    SELECT true, store_key, candidate_id, score, expires_at
    FROM roll_back_product
    JOIN (SELECT store_key, entity_class FROM key_claims WHERE wins) k USING (store_key)
    SEMI JOIN catalog_items c ON c.entity_class = k.entity_class AND c.item_id = candidate_id
), images AS (
    SELECT is_new, store_key, list((candidate_id, score) ORDER BY candidate_id) AS content,
           count(*) AS members, sum(score) AS score_sum,
           if(count(expires_at) = count(*), max(expires_at), NULL) AS expires_at
    FROM sides
    GROUP BY ALL
)
SELECT store_key,
       CASE WHEN o.members IS NULL THEN 'create'
            WHEN n.members IS NULL THEN 'delete'
            WHEN o.content <> n.content THEN 'replace'
            WHEN o.expires_at IS DISTINCT FROM n.expires_at THEN 'expire'
            ELSE 'none' END AS action,
       coalesce(n.members, 0) AS members, coalesce(n.score_sum, 0) AS score_sum, n.expires_at
FROM (SELECT * FROM images WHERE NOT is_new) o
FULL JOIN (SELECT * FROM images WHERE is_new) n USING (store_key)

WITH merged AS (
    SELECT * FROM live_members WHERE store_key NOT IN (SELECT store_key FROM run_lists)
    UNION ALL
    SELECT store_key, candidate_id, score, TIMESTAMPTZ '2025-04-30 00:00:00+00'
    FROM run_lists
    WHERE score > 0 AND rank <= 200
)
SELECT store_key, candidate_id, score,
       row_number() OVER (PARTITION BY store_key ORDER BY score DESC, candidate_id)::INT AS rank,
       expires_at
FROM merged

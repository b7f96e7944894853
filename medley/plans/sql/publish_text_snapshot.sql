WITH merged AS (
    SELECT store_key, candidate_id, score,
           if(has_entries IS NULL, expires_at, TIMESTAMPTZ '2025-04-30 00:00:00+00') AS expires_at
    FROM live_members LEFT JOIN unpublished_lists USING (store_key)
    WHERE has_entries IS NOT TRUE
    UNION ALL
    SELECT store_key, candidate_id, score, TIMESTAMPTZ '2025-04-30 00:00:00+00'
    FROM unpublished_lists JOIN line_members USING (line_no)
    WHERE score > 0 AND rank <= 200
)
SELECT store_key, candidate_id, score,
       row_number() OVER (PARTITION BY store_key ORDER BY score DESC, candidate_id)::INT AS rank,
       expires_at
FROM merged

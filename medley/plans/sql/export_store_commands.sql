WITH commands AS (
    SELECT store_key, 0 AS place, 'delete' AS command FROM unpublished_lists WHERE has_entries
    UNION ALL BY NAME
    SELECT store_key, rank AS place, 'add' AS command, candidate_id, score
    FROM unpublished_lists JOIN line_members USING (line_no)
    WHERE score > 0 AND rank <= 200
    UNION ALL BY NAME
    SELECT store_key, 201 AS place, 'expire' AS command,
           TIMESTAMPTZ '2025-04-30 00:00:00+00' AS expires_at
    FROM unpublished_lists
)
SELECT store_key, row_number() OVER (PARTITION BY store_key ORDER BY place)::INT AS step,
       command, candidate_id, score, expires_at
FROM commands

WITH newest AS (
    SELECT store_key, line_no, (run_date + 30)::TIMESTAMP AT TIME ZONE 'UTC' AS expires_at
    FROM written_lists
    WHERE len(ids) > 0
    QUALIFY row_number() OVER (PARTITION BY store_key ORDER BY run_date DESC, line_no DESC) = 1
)
SELECT store_key, candidate_id, score, rank, expires_at
FROM newest JOIN line_members USING (line_no)
WHERE score > 0 AND rank <= 200 AND expires_at > TIMESTAMPTZ '2025-03-31 00:00:00+00'

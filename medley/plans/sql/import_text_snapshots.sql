WITH last_lines AS (
    SELECT product, run_date, store_key, max(line_no) AS line_no FROM written_lists GROUP BY ALL
)
SELECT product, run_date, store_key, line_no, candidate_id, score, rank
FROM last_lines JOIN line_members USING (line_no)

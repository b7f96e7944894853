-- The last line of each key on the day that is not yet published, empty lists included.
SELECT store_key, line_no, len(ids) > 0 AS has_entries
FROM written_lists
WHERE run_date = DATE '2025-03-30'
QUALIFY line_no = max(line_no) OVER (PARTITION BY store_key)

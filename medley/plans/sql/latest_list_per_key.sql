SELECT store_key, candidate_id, product, run_date, score, rank,
       count(DISTINCT line_no) OVER (PARTITION BY store_key) AS versions
FROM import_text_snapshots
QUALIFY dense_rank() OVER (PARTITION BY store_key ORDER BY run_date DESC, line_no DESC) = 1

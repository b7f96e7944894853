-- An appearance lasts until the first later version of its list that lacks the candidate.
WITH present AS (
    SELECT * FROM import_text_snapshots WHERE score > 0
), absent AS (
    SELECT product, store_key, candidate_id, run_date
    FROM (SELECT DISTINCT product, store_key, run_date FROM import_text_snapshots)
    JOIN (SELECT DISTINCT product, store_key, candidate_id FROM present) USING (product, store_key)
    EXCEPT
    SELECT product, store_key, candidate_id, run_date FROM present
), ended AS (
    SELECT product, store_key, candidate_id, p.run_date, rank,
           min(a.run_date) FILTER (a.run_date > p.run_date) AS valid_to
    FROM present p LEFT JOIN absent a USING (product, store_key, candidate_id)
    GROUP BY ALL
)
SELECT product, store_key, candidate_id, min(run_date) AS valid_from, valid_to,
       count(*) AS versions, min(rank) AS best_rank
FROM ended
GROUP BY ALL

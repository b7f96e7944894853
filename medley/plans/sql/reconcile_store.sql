WITH published AS (
    SELECT * FROM import_text_snapshots
    WHERE run_date = DATE '2025-03-29'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY store_key)
), sides AS (
    SELECT store_key, e.score AS expected, a.score AS actual
    FROM (SELECT * FROM published WHERE score > 0) e
    FULL JOIN served_members a USING (store_key, candidate_id)
)
SELECT store_key,
       count(*) FILTER (abs(expected - actual) <= 1e-12) AS matching,
       count(*) FILTER (abs(expected - actual) > 1e-12) AS changed,
       count(expected) FILTER (actual IS NULL) AS missing,
       count(actual) FILTER (expected IS NULL) AS extra,
       changed + missing + extra = 0 AS in_sync
FROM (SELECT DISTINCT store_key FROM published) LEFT JOIN sides USING (store_key)
GROUP BY store_key

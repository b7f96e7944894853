WITH lists AS (
    SELECT product, run_date, store_key, list(candidate_id ORDER BY rank) AS ids
    FROM import_text_snapshots
    WHERE score > 0
    GROUP BY ALL
), steps AS (
    SELECT *, lag(run_date) OVER (PARTITION BY product ORDER BY run_date) AS previous_date
    FROM (SELECT DISTINCT product, run_date FROM lists)
    QUALIFY previous_date IS NOT NULL
), later AS (
    SELECT steps.*, store_key, ids AS a FROM steps JOIN lists USING (product, run_date)
), earlier AS (
    SELECT s.*, store_key, ids AS b
    FROM steps s JOIN lists l ON l.product = s.product AND l.run_date = s.previous_date
), compared AS (
    SELECT *, if(a IS NULL OR b IS NULL, NULL, len(list_intersect(a, b))) AS common
    FROM later FULL JOIN earlier USING (product, run_date, previous_date, store_key)
)
SELECT product, run_date, previous_date,
       count(*) FILTER (b IS NULL) AS keys_added,
       count(*) FILTER (a IS NULL) AS keys_dropped,
       count(common) AS keys_common,
       count(*) FILTER (a[1] <> b[1]) AS best_changed,
       coalesce(sum(len(a) - common), 0)::BIGINT AS members_added,
       coalesce(sum(len(b) - common), 0)::BIGINT AS members_dropped,
       avg(common / (len(a) + len(b) - common)) AS mean_overlap
FROM compared
GROUP BY ALL

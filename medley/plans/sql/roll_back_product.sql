WITH own AS (
    SELECT * FROM import_text_snapshots WHERE product = 'related_songs'
), undone AS (
    SELECT store_key FROM own WHERE run_date = DATE '2025-03-29'
), earlier AS (
    SELECT * FROM own
    WHERE run_date < DATE '2025-03-29' AND store_key IN (SELECT store_key FROM undone)
    QUALIFY run_date = max(run_date) OVER (PARTITION BY store_key)
), merged AS (
    SELECT *, false AS restored FROM served_members
    WHERE store_key NOT IN (SELECT store_key FROM undone)
    UNION ALL
    SELECT store_key, candidate_id, score, (run_date + 30)::TIMESTAMP AT TIME ZONE 'UTC', true
    FROM earlier
    WHERE score > 0 AND rank <= 200
)
SELECT * FROM merged WHERE expires_at IS NULL OR expires_at > TIMESTAMPTZ '2025-03-31 00:00:00+00'

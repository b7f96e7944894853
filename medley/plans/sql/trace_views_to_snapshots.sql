WITH views AS (
    SELECT event_id, product, request_id, candidate_id, event_day,
           key_prefix || item_id AS store_key
    FROM logged_events JOIN keyed_products USING (source)
    WHERE action = 'view' AND item_id IS NOT NULL AND candidate_id IS NOT NULL
      AND event_time IS NOT NULL
), lists AS (
    SELECT DISTINCT store_key, run_date, line_no FROM import_text_snapshots
    WHERE run_date < DATE '2025-03-30'
), dated AS (
    SELECT v.*, run_date, line_no
    FROM views v LEFT JOIN lists l ON l.store_key = v.store_key AND run_date <= event_day
    QUALIFY row_number() OVER (PARTITION BY event_id, product
                               ORDER BY run_date DESC, line_no DESC) = 1
), judged AS (
    SELECT d.*, score, rank,
           CASE WHEN d.run_date IS NULL THEN 'no_list'
                WHEN event_day - d.run_date >= 30 THEN 'expired'
                WHEN score > 0 THEN 'listed' ELSE 'not_listed' END AS status
    FROM dated d LEFT JOIN import_text_snapshots m USING (line_no, candidate_id)
)
SELECT event_id, product, run_date, status, if(status = 'listed', score, NULL) AS score,
       if(status = 'listed', rank, NULL) AS rank,
       EXISTS (SELECT 1 FROM feedback_log c
               WHERE action = 'click' AND c.request_id = j.request_id
                 AND c.candidate_id = j.candidate_id) AS clicked
FROM judged j

WITH weights AS (
    SELECT unnest(range(9))::INT AS w
), pairs AS (
    SELECT item_id, candidate_id,
           coalesce(max(score) FILTER (model_name = 'colisten'), 0) AS a,
           coalesce(max(score) FILTER (model_name = 'lyric_match'), 0) AS b
    FROM usable_scores JOIN model_registry USING (model_id)
    GROUP BY ALL
), shown AS (
    SELECT w, item_id, candidate_id, (w * a + (8 - w) * b) / 8 AS score
    FROM pairs, weights
    WHERE score > 0
    QUALIFY row_number() OVER (PARTITION BY w, item_id ORDER BY score DESC, candidate_id) <= 10
), clicked AS (
    SELECT event_id, item_id, candidate_id FROM song_events
    WHERE action = 'click' AND item_id IS NOT NULL
), counts AS (
    SELECT w AS colisten_weight, count(DISTINCT item_id) AS pages,
           (SELECT count(*) FROM clicked) AS clicks, count(event_id) AS hits
    FROM weights LEFT JOIN shown USING (w) LEFT JOIN clicked USING (item_id, candidate_id)
    GROUP BY w
)
SELECT *, hits / nullif(clicks, 0) AS hit_rate,
       row_number() OVER (ORDER BY hits DESC, colisten_weight) = 1 AS best
FROM counts

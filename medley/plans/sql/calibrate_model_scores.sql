-- A bin's isotonic fit: over starts at or before it, the largest of the smallest pooled click rates
-- over ends at or after it.
WITH bins AS (
    SELECT model_id, greatest(least(floor(64 * score), 6400), -6400)::INT AS score_bin,
           count(*) AS views, count(*) FILTER (clicked) AS clicks
    FROM labelled_views
    JOIN best_scores USING (item_id, candidate_id)
    JOIN classed_models USING (model_id)
    WHERE entity_class = 'song'
    GROUP BY ALL
), spans AS (
    SELECT model_id, a.score_bin AS start_bin, b.score_bin,
           sum(b.clicks) OVER so_far / sum(b.views) OVER so_far AS rate
    FROM bins a JOIN bins b USING (model_id)
    WHERE a.score_bin <= b.score_bin
    WINDOW so_far AS (PARTITION BY model_id, a.score_bin ORDER BY b.score_bin)
), floors AS (
    SELECT model_id, score_bin,
           min(rate) OVER (PARTITION BY model_id, start_bin ORDER BY score_bin DESC) AS lowest
    FROM spans
)
SELECT model_id, score_bin, views, clicks, max(lowest) AS probability
FROM bins JOIN floors USING (model_id, score_bin)
GROUP BY ALL

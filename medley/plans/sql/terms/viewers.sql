-- The views and clicks of each user who saw a source's pages in an experiment.
SELECT experiment, source, user_id,
       count(*) FILTER (action = 'view') AS v, count(*) FILTER (action = 'click') AS c
FROM logged_events
WHERE experiment IS NOT NULL AND source IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
HAVING v > 0

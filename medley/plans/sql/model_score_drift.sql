WITH delivered AS (
    SELECT DISTINCT *, (loaded_at AT TIME ZONE 'UTC')::DATE AS load_day FROM usable_scores
), daily AS (
    SELECT model_id, load_day, count(*) AS scores, avg(score) AS mean_score,
           stddev_pop(score) AS std_score, count(*) FILTER (score <= 0) AS nonpositive
    FROM delivered
    GROUP BY ALL
), earlier AS (
    SELECT d.model_id, d.load_day, avg(score) AS prior_mean, stddev_pop(score) AS prior_std
    FROM daily d
    JOIN delivered e ON e.model_id = d.model_id AND d.load_day - e.load_day BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT daily.*, prior_mean, abs(mean_score - prior_mean) > prior_std / 4 AS drifted
FROM daily LEFT JOIN earlier USING (model_id, load_day)

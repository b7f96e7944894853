WITH RECURSIVE fitted AS (
    SELECT item_id, candidate_id, slot, clicked, 0 AS step, 0.5::DOUBLE AS e, 0.5::DOUBLE AS a
    FROM labelled_views
    WHERE slot > 0
    UNION ALL
    SELECT item_id, candidate_id, slot, clicked, step + 1,
           avg(if(clicked, 1, e * (1 - a) / (1 - e * a))) OVER (PARTITION BY slot),
           avg(if(clicked, 1, a * (1 - e) / (1 - e * a))) OVER (PARTITION BY item_id, candidate_id)
    FROM fitted
    WHERE step < 20
)
SELECT slot, count(*) AS views, count(*) FILTER (clicked) AS clicks, any_value(e) AS examination
FROM fitted
WHERE step = 20
GROUP BY slot

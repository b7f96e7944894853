WITH halved AS (
    SELECT *, (('0x' || md5(concat_ws(':', experiment, source, user_id))[:15])::BIGINT >> split) & 1
               AS half
    FROM viewers, range(60) AS splits(split)
), rated AS (
    SELECT *, sum(c) OVER same_half / sum(v) OVER same_half AS r
    FROM halved
    WINDOW same_half AS (PARTITION BY experiment, source, split, half)
), halves AS (
    SELECT experiment, source, split, half, r,
           count(*) / (count(*) - 1) * sum(pow(c - r * v, 2)) / pow(sum(v), 2) AS variance
    FROM rated
    GROUP BY ALL
    HAVING count(*) > 1
), tests AS (
    SELECT experiment, source, abs(a.r - b.r) > 1.96 * sqrt(a.variance + b.variance) AS is_alarm
    FROM halves a JOIN halves b USING (experiment, source, split)
    WHERE a.half < b.half
)
SELECT experiment, source, count(is_alarm) AS splits, count(*) FILTER (is_alarm) AS alarms,
       avg(is_alarm::INT) AS alarm_rate
FROM (SELECT DISTINCT experiment, source FROM viewers) LEFT JOIN tests USING (experiment, source)
GROUP BY ALL

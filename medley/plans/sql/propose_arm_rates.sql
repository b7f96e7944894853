-- Shares are rounded to nine decimals here, where the job uses exact fractions.
WITH shares AS (
    SELECT experiment, arm_no,
           bool_and(views > 0) OVER whole AND sum(clicks) OVER whole > 0
               AND count(*) OVER whole <= 100 AS is_usable,
           click_rate / nullif(sum(click_rate) OVER whole, 0) AS part,
           round((100 - count(*) OVER whole) * part, 9)::DECIMAL(18, 9) AS share
    FROM arm_feedback
    WINDOW whole AS (PARTITION BY experiment)
), rates AS (
    SELECT experiment, arm_no, product, rate AS old_rate,
           if(is_usable,
              1 + floor(share) + (row_number() OVER (whole ORDER BY share % 1 DESC, arm_no)
                                  <= 100 - sum(1 + floor(share)) OVER whole)::INT,
              rate)::BIGINT AS new_rate
    FROM shares JOIN running_arms USING (experiment, arm_no)
    WINDOW whole AS (PARTITION BY experiment)
), ranges AS (
    SELECT *, sum(new_rate) OVER (PARTITION BY experiment ORDER BY arm_no) AS hi,
           sum(new_rate) OVER (PARTITION BY experiment) AS total
    FROM rates
)
SELECT experiment, arm_no, product, old_rate, new_rate,
       count(*) FILTER (bucket * total < (hi - new_rate) * 10000 OR bucket * total >= hi * 10000)
           AS users_leaving
FROM ranges LEFT JOIN assign_users_to_arms USING (experiment, arm_no, product)
GROUP BY ALL

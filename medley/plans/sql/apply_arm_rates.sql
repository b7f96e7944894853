WITH buckets AS (
    SELECT range::INT AS bucket FROM range(10000)
), proposed AS (
    SELECT experiment, arm_no, product, new_rate,
           sum(new_rate) OVER (PARTITION BY experiment ORDER BY arm_no) AS hi,
           sum(new_rate) OVER (PARTITION BY experiment) AS total
    FROM propose_arm_rates
), quotas AS (
    SELECT experiment, arm_no, product,
           count(*) FILTER ((hi - new_rate) * 10000 <= bucket * total
                            AND bucket * total < hi * 10000) AS quota
    FROM proposed, buckets
    GROUP BY ALL
), owners AS (
    SELECT experiment, arm_no, bucket,
           row_number() OVER (PARTITION BY experiment, arm_no ORDER BY bucket) AS place
    FROM running_arms, buckets
    WHERE lo * 10000 <= bucket * total AND bucket * total < hi * 10000
), released AS (
    SELECT experiment, bucket, row_number() OVER (PARTITION BY experiment ORDER BY bucket) AS turn
    FROM owners JOIN quotas USING (experiment, arm_no)
    WHERE place > quota
), vacancies AS (
    SELECT experiment, arm_no, product,
           row_number() OVER (PARTITION BY experiment ORDER BY arm_no, place) AS turn
    FROM (SELECT *, unnest(range(1, quota + 1)) AS place FROM quotas)
    ANTI JOIN owners USING (experiment, arm_no, place)
), moves AS (
    SELECT * FROM released JOIN vacancies USING (experiment, turn)
)
SELECT experiment, user_id, bucket, u.arm_no AS old_arm_no, coalesce(m.arm_no, u.arm_no) AS arm_no,
       coalesce(m.product, u.product) AS product
FROM assign_users_to_arms u LEFT JOIN moves m USING (experiment, bucket)

SELECT experiment, user_id,
       (('0x' || md5(experiment || ':' || user_id)[:8])::BIGINT % 10000)::INT AS bucket,
       arm_no, product
FROM running_arms, (SELECT DISTINCT user_id FROM feedback_log WHERE user_id IS NOT NULL)
WHERE lo * 10000 <= bucket * total AND bucket * total < hi * 10000

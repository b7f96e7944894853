-- 0.8416... is the 80th percentile of the normal distribution.
SELECT experiment, arm_no, users,
       (1.96 + 0.8416212335729143) * std_error / nullif(control_rate, 0) AS detectable_lift,
       ceil(users * pow(detectable_lift / 0.05, 2))::BIGINT AS users_needed
FROM arm_lift_significance

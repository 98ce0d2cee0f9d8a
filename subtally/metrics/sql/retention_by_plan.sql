SELECT
    plan_name,
    day_n,
    count(*) FILTER (is_eligible) AS n_eligible,
    count(*) FILTER (is_retained) AS n_retained,
    n_retained / nullif(n_eligible, 0) AS rate
FROM retention_outcomes
JOIN (
    SELECT user_id, first(plan_name ORDER BY start_date, subscription_id) AS plan_name
    FROM fact_subscriptions
    WHERE start_date <= DATE '2025-09-30'
    GROUP BY user_id
) USING (user_id)
GROUP BY plan_name, day_n

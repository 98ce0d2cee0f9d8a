SELECT
    from_plan,
    to_plan,
    count(*) AS n_transitions,
    count(DISTINCT user_id) AS n_users,
    count(*) / sum(count(*)) OVER (PARTITION BY from_plan) AS share
FROM (
    SELECT
        user_id,
        plan_name AS from_plan,
        lead(plan_name) OVER (PARTITION BY user_id ORDER BY start_date, subscription_id) AS to_plan
    FROM fact_subscriptions
    WHERE user_id IS NOT NULL AND start_date IS NOT NULL
)
WHERE to_plan IS NOT NULL
GROUP BY from_plan, to_plan

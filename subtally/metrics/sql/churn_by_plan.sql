WITH months AS (
    SELECT *
    FROM (SELECT DISTINCT plan_name FROM fact_subscriptions), (SELECT DISTINCT month_start AS month FROM dim_date)
)
SELECT
    m.plan_name,
    m.month,
    count(opening.subscription_id) AS n_opening,
    n_opening - count(closing.subscription_id) AS n_churned,
    n_churned / nullif(n_opening, 0) AS rate
FROM months m
LEFT JOIN live_subscriptions opening ON opening.plan_name = m.plan_name AND opening.month = m.month - INTERVAL 1 MONTH
LEFT JOIN live_subscriptions closing ON closing.month = m.month AND closing.subscription_id = opening.subscription_id
GROUP BY m.plan_name, m.month

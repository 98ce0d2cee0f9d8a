SELECT
    month_start AS month,
    count(opening.subscription_id) AS n_opening,
    n_opening - count(closing.subscription_id) AS n_churned,
    n_churned / nullif(n_opening, 0) AS rate
FROM (SELECT DISTINCT month_start FROM dim_date)
LEFT JOIN live_subscriptions opening ON opening.month = month_start - INTERVAL 1 MONTH
LEFT JOIN live_subscriptions closing
    ON closing.month = month_start AND closing.subscription_id = opening.subscription_id
GROUP BY month_start

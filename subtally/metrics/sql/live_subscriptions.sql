-- Each subscription once for every month end up to the reporting day at which it is live.
SELECT month::DATE AS month, subscription_id, user_id, plan_name, monthly_price
FROM (
    SELECT *, unnest(generate_series(date_trunc('month', start_date), DATE '2025-09-30', INTERVAL 1 MONTH)) AS month
    FROM fact_subscriptions
)
WHERE effective_end IS NULL OR effective_end > last_day(month)

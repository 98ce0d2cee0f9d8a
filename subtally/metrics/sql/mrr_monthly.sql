SELECT month, count(subscription_id) AS n_live, coalesce(sum(monthly_price), 0)::DECIMAL(28, 2) AS mrr
FROM (SELECT DISTINCT month_start AS month FROM dim_date)
LEFT JOIN live_subscriptions USING (month)
GROUP BY month

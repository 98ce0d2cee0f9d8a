WITH paying AS (
    SELECT user_id, month, sum(monthly_price) AS mrr, min(month) OVER (PARTITION BY user_id) AS first_month
    FROM live_subscriptions
    WHERE user_id IS NOT NULL AND monthly_price > 0
    GROUP BY user_id, month
),
changes AS (
    SELECT month, first_month, coalesce(mrr_before, 0) AS was, coalesce(mrr, 0) AS now
    FROM paying
    FULL JOIN (SELECT user_id, (month + INTERVAL 1 MONTH)::DATE AS month, mrr AS mrr_before FROM paying)
        USING (user_id, month)
)
SELECT
    month,
    coalesce(sum(was), 0)::DECIMAL(28, 2) AS opening_mrr,
    coalesce(sum(now) FILTER (was = 0 AND month = first_month), 0)::DECIMAL(28, 2) AS new_mrr,
    coalesce(sum(now) FILTER (was = 0 AND month > first_month), 0)::DECIMAL(28, 2) AS reactivated_mrr,
    coalesce(sum(now - was) FILTER (was > 0 AND now > was), 0)::DECIMAL(28, 2) AS expansion_mrr,
    coalesce(sum(now - was) FILTER (now > 0 AND now < was), 0)::DECIMAL(28, 2) AS contraction_mrr,
    coalesce(sum(-was) FILTER (now = 0), 0)::DECIMAL(28, 2) AS churned_mrr,
    coalesce(sum(now), 0)::DECIMAL(28, 2) AS closing_mrr
FROM (SELECT DISTINCT month_start AS month FROM dim_date)
LEFT JOIN changes USING (month)
GROUP BY month

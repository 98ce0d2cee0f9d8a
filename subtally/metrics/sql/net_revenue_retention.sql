WITH paying AS (
    SELECT month, monthly_price, min(month) OVER (PARTITION BY user_id) AS cohort_month
    FROM live_subscriptions
    WHERE user_id IS NOT NULL AND monthly_price > 0
),
cohorts AS (
    SELECT
        cohort_month,
        sum(monthly_price)::DECIMAL(28, 2) AS starting_mrr,
        unnest(generate_series(cohort_month, DATE '2025-09-30', INTERVAL 1 MONTH))::DATE AS month
    FROM paying
    WHERE paying.month = cohort_month
    GROUP BY cohort_month
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month)::INTEGER AS age,
    starting_mrr,
    coalesce(sum(monthly_price), 0)::DECIMAL(28, 2) AS mrr,
    mrr::DOUBLE / starting_mrr AS retention
FROM cohorts
LEFT JOIN paying USING (cohort_month, month)
GROUP BY cohort_month, month, starting_mrr

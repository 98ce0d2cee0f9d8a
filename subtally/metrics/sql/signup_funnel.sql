WITH opens AS (
    SELECT *, (
        SELECT min(activity_date) FROM fact_user_activity
        WHERE user_id = u.user_id AND event_name = 'APP_OPEN' AND activity_date >= signup_date
    ) AS opened
    FROM dim_users u
    WHERE signup_date IS NOT NULL
),
starts AS (
    SELECT *, (
        SELECT min(start_date) FROM fact_subscriptions WHERE user_id = u.user_id AND start_date >= opened
    ) AS subscribed
    FROM opens u
),
payments AS (
    SELECT *, (
        SELECT min(invoice_date) FROM fact_invoices
        WHERE user_id = u.user_id AND revenue > 0 AND invoice_date >= subscribed
    ) AS paid
    FROM starts u
)
SELECT
    cohort_month,
    count(*) AS n_signed_up,
    count(opened) AS n_opened,
    count(subscribed) AS n_subscribed,
    count(paid) AS n_paid,
    median(paid - signup_date) AS median_days_to_pay
FROM payments
GROUP BY ALL

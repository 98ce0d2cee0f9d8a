SELECT *, (first_paid_date - signup_date)::INTEGER AS days_to_pay
FROM (
    SELECT
        user_id,
        signup_date,
        (SELECT count(*) FROM stg_sessions WHERE user_id = u.user_id) AS n_sessions,
        (SELECT coalesce(sum(n_events), 0) FROM fact_user_activity WHERE user_id = u.user_id)::BIGINT AS n_events,
        (SELECT count(DISTINCT activity_date) FROM fact_user_activity WHERE user_id = u.user_id) AS active_days,
        (SELECT max(activity_date) FROM fact_user_activity WHERE user_id = u.user_id) AS last_active,
        (SELECT coalesce(sum(revenue), 0) FROM fact_invoices WHERE user_id = u.user_id)::DECIMAL(28, 2) AS revenue,
        (SELECT min(invoice_date) FROM fact_invoices WHERE user_id = u.user_id AND revenue > 0) AS first_paid_date
    FROM dim_users u
)

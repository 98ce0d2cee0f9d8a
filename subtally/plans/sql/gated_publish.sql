WITH outcomes(rule, table_name, n_rows, n_failed) AS (
    SELECT 'unexpected_status', 'fact_subscriptions', count(*), count(*) FILTER (status NOT IN ('ACTIVE', 'CHURNED'))
    FROM fact_subscriptions
    UNION ALL
    SELECT 'ends_before_start', 'fact_subscriptions', count(*), count(*) FILTER (effective_end < start_date)
    FROM fact_subscriptions
    UNION ALL
    SELECT 'paid_without_amount', 'fact_invoices', count(*), count(*) FILTER (is_paid AND amount IS NULL)
    FROM fact_invoices
    UNION ALL
    SELECT 'billed_outside_term', 'fact_invoices', count(*),
        count(*) FILTER (period_start < start_date OR period_start >= effective_end)
    FROM fact_invoices LEFT JOIN fact_subscriptions USING (subscription_id)
    UNION ALL
    SELECT 'active_before_signup', 'fact_user_activity', count(*), count(*) FILTER (activity_date < signup_date)
    FROM fact_user_activity LEFT JOIN dim_users USING (user_id)
)
SELECT *, 10 * n_failed <= n_rows AS passed, bool_and(10 * n_failed <= n_rows) OVER () AS published
FROM outcomes

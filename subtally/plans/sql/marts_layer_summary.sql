SELECT table_name, n_rows, n_users, total::DECIMAL(28, 2) AS total
FROM (
    SELECT 'dim_users' AS table_name, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, NULL AS total
    FROM dim_users
    UNION ALL SELECT 'dim_plans', count(*), NULL, coalesce(sum(monthly_price), 0) FROM dim_plans
    UNION ALL SELECT 'dim_date', count(*), NULL, NULL FROM dim_date
    UNION ALL SELECT 'fact_sessions', count(*), count(DISTINCT user_id), NULL FROM fact_sessions
    UNION ALL SELECT 'fact_subscriptions', count(*), count(DISTINCT user_id), coalesce(sum(monthly_price), 0)
    FROM fact_subscriptions
    UNION ALL SELECT 'fact_invoices', count(*), count(DISTINCT user_id), coalesce(sum(revenue), 0)
    FROM fact_invoices
    UNION ALL SELECT 'fact_user_activity', count(*), count(DISTINCT user_id), coalesce(sum(n_events), 0)::BIGINT
    FROM fact_user_activity
)

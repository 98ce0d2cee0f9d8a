SELECT
    measure,
    raw_value::DECIMAL(28, 2) AS raw_value,
    staging_value::DECIMAL(28, 2) AS staging_value,
    mart_value::DECIMAL(28, 2) AS mart_value,
    (raw_value - mart_value)::DECIMAL(28, 2) AS difference
FROM (
    SELECT
        'users' AS measure,
        (SELECT count(*) FROM raw_users) AS raw_value,
        (SELECT count(*) FROM stg_users) AS staging_value,
        (SELECT count(*) FROM dim_users) AS mart_value
    UNION ALL SELECT
        'sessions',
        (SELECT count(*) FROM raw_sessions),
        (SELECT count(*) FROM stg_sessions),
        (SELECT count(*) FROM fact_sessions)
    UNION ALL SELECT
        'subscriptions',
        (SELECT count(*) FROM raw_subscriptions),
        (SELECT count(*) FROM stg_subscriptions),
        (SELECT count(*) FROM fact_subscriptions)
    UNION ALL SELECT
        'invoices',
        (SELECT count(*) FROM raw_invoices),
        (SELECT count(*) FROM stg_invoices),
        (SELECT count(*) FROM fact_invoices)
    UNION ALL SELECT
        'events',
        (SELECT count(*) FROM raw_events),
        (SELECT count(*) FROM stg_events),
        (SELECT coalesce(sum(n_events), 0)::BIGINT FROM fact_user_activity)
    UNION ALL SELECT
        'revenue',
        (SELECT coalesce(sum(amount), 0) FROM stg_invoices WHERE is_paid),
        (SELECT coalesce(sum(amount), 0) FROM stg_invoices WHERE is_paid),
        (SELECT coalesce(sum(revenue), 0) FROM fact_invoices)
)

SELECT 'stg_users' AS table_name, 'rows' AS check_name, count(*) AS n FROM stg_users
UNION ALL SELECT 'stg_users', 'null_region', count(*) FROM stg_users WHERE region IS NULL
UNION ALL SELECT 'stg_sessions', 'rows', count(*) FROM stg_sessions
UNION ALL SELECT 'stg_sessions', 'null_utm_source', count(*) FROM stg_sessions WHERE utm_source IS NULL
UNION ALL SELECT 'stg_sessions', 'null_utm_medium', count(*) FROM stg_sessions WHERE utm_medium IS NULL
UNION ALL SELECT 'stg_subscriptions', 'rows', count(*) FROM stg_subscriptions
UNION ALL SELECT 'stg_subscriptions', 'null_status', count(*) FROM stg_subscriptions WHERE status IS NULL
UNION ALL SELECT 'stg_subscriptions', 'unknown_status', count(*) FROM stg_subscriptions WHERE status = 'UNKNOWN'
UNION ALL SELECT 'stg_invoices', 'rows', count(*) FROM stg_invoices
UNION ALL SELECT 'stg_invoices', 'negative_amount', count(*) FROM stg_invoices WHERE amount < 0
UNION ALL SELECT 'stg_invoices', 'null_amount', count(*) FROM stg_invoices WHERE amount IS NULL
UNION ALL SELECT 'stg_events', 'rows', count(*) FROM stg_events
UNION ALL SELECT 'stg_events', 'null_user_id', count(*) FROM stg_events WHERE user_id IS NULL
UNION ALL SELECT replace(table_name, 'raw_', 'stg_'), 'duplicates_removed', n_removed FROM count_duplicates_removed

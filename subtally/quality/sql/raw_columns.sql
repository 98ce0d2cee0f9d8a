SELECT *
FROM (
    VALUES
        ('raw_users', 'ingest_seq', 1, 'bigint'),
        ('raw_users', 'user_id', 2, 'bigint'),
        ('raw_users', 'signup_date', 3, 'string'),
        ('raw_users', 'region', 4, 'string'),
        ('raw_users', 'loaded_at', 5, 'timestamp_ntz'),
        ('raw_sessions', 'ingest_seq', 1, 'bigint'),
        ('raw_sessions', 'session_id', 2, 'bigint'),
        ('raw_sessions', 'user_id', 3, 'bigint'),
        ('raw_sessions', 'session_date', 4, 'string'),
        ('raw_sessions', 'utm_source', 5, 'string'),
        ('raw_sessions', 'utm_medium', 6, 'string'),
        ('raw_sessions', 'utm_campaign', 7, 'string'),
        ('raw_sessions', 'loaded_at', 8, 'timestamp_ntz'),
        ('raw_plans', 'ingest_seq', 1, 'bigint'),
        ('raw_plans', 'plan_id', 2, 'bigint'),
        ('raw_plans', 'plan_name', 3, 'string'),
        ('raw_plans', 'monthly_price', 4, 'string'),
        ('raw_plans', 'loaded_at', 5, 'timestamp_ntz'),
        ('raw_subscriptions', 'ingest_seq', 1, 'bigint'),
        ('raw_subscriptions', 'subscription_id', 2, 'bigint'),
        ('raw_subscriptions', 'user_id', 3, 'bigint'),
        ('raw_subscriptions', 'plan_id', 4, 'bigint'),
        ('raw_subscriptions', 'start_date', 5, 'string'),
        ('raw_subscriptions', 'end_date', 6, 'string'),
        ('raw_subscriptions', 'status', 7, 'string'),
        ('raw_subscriptions', 'loaded_at', 8, 'timestamp_ntz'),
        ('raw_invoices', 'ingest_seq', 1, 'bigint'),
        ('raw_invoices', 'invoice_id', 2, 'bigint'),
        ('raw_invoices', 'subscription_id', 3, 'bigint'),
        ('raw_invoices', 'period_start', 4, 'string'),
        ('raw_invoices', 'period_end', 5, 'string'),
        ('raw_invoices', 'invoice_date', 6, 'string'),
        ('raw_invoices', 'amount', 7, 'string'),
        ('raw_invoices', 'is_paid', 8, 'boolean'),
        ('raw_invoices', 'loaded_at', 9, 'timestamp_ntz'),
        ('raw_events', 'user_id', 1, 'bigint'),
        ('raw_events', 'event_date', 2, 'string'),
        ('raw_events', 'event_name', 3, 'string'),
        ('raw_events', 'loaded_at', 4, 'timestamp_ntz')
) AS declared(table_name, column_name, column_no, data_type)

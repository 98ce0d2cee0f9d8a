SELECT *
FROM (
    VALUES
        ('stg_users', 'ingest_seq', 1, 'bigint'),
        ('stg_users', 'user_id', 2, 'bigint'),
        ('stg_users', 'signup_date', 3, 'timestamp_ntz'),
        ('stg_users', 'region', 4, 'string'),
        ('stg_users', 'loaded_at', 5, 'timestamp_ntz'),
        ('stg_sessions', 'ingest_seq', 1, 'bigint'),
        ('stg_sessions', 'session_id', 2, 'bigint'),
        ('stg_sessions', 'user_id', 3, 'bigint'),
        ('stg_sessions', 'session_date', 4, 'timestamp_ntz'),
        ('stg_sessions', 'utm_source', 5, 'string'),
        ('stg_sessions', 'utm_medium', 6, 'string'),
        ('stg_sessions', 'utm_campaign', 7, 'string'),
        ('stg_sessions', 'loaded_at', 8, 'timestamp_ntz'),
        ('stg_subscriptions', 'ingest_seq', 1, 'bigint'),
        ('stg_subscriptions', 'subscription_id', 2, 'bigint'),
        ('stg_subscriptions', 'user_id', 3, 'bigint'),
        ('stg_subscriptions', 'plan_id', 4, 'bigint'),
        ('stg_subscriptions', 'start_date', 5, 'timestamp_ntz'),
        ('stg_subscriptions', 'end_date', 6, 'timestamp_ntz'),
        ('stg_subscriptions', 'status', 7, 'string'),
        ('stg_subscriptions', 'loaded_at', 8, 'timestamp_ntz'),
        ('stg_invoices', 'ingest_seq', 1, 'bigint'),
        ('stg_invoices', 'invoice_id', 2, 'bigint'),
        ('stg_invoices', 'subscription_id', 3, 'bigint'),
        ('stg_invoices', 'period_start', 4, 'timestamp_ntz'),
        ('stg_invoices', 'period_end', 5, 'timestamp_ntz'),
        ('stg_invoices', 'invoice_date', 6, 'timestamp_ntz'),
        ('stg_invoices', 'amount', 7, 'decimal(18,2)'),
        ('stg_invoices', 'is_paid', 8, 'boolean'),
        ('stg_invoices', 'loaded_at', 9, 'timestamp_ntz'),
        ('stg_events', 'user_id', 1, 'bigint'),
        ('stg_events', 'event_date', 2, 'timestamp_ntz'),
        ('stg_events', 'event_name', 3, 'string'),
        ('stg_events', 'loaded_at', 4, 'timestamp_ntz')
) AS declared(table_name, column_name, column_no, data_type)

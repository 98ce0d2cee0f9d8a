SELECT 'raw_subscriptions' AS table_name, status FROM raw_subscriptions
UNION
SELECT 'stg_subscriptions', status FROM stg_subscriptions

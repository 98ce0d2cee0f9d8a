SELECT 'stg_users' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_users) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'stg_sessions' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_sessions) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'stg_subscriptions' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_subscriptions) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'stg_invoices' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_invoices) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'stg_events' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_events) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))

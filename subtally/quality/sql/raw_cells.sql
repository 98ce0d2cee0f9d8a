SELECT 'raw_users' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_users) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'raw_sessions' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_sessions) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'raw_plans' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_plans) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'raw_subscriptions' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_subscriptions) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'raw_invoices' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_invoices) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'raw_events' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_events) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))

SELECT 'raw_users' AS table_name, count(*) - (SELECT count(*) FROM stg_users) AS n_removed FROM raw_users
UNION ALL
SELECT 'raw_sessions', count(*) - (SELECT count(*) FROM stg_sessions) FROM raw_sessions

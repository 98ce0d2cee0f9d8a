SELECT
    'raw_users' AS table_name,
    user_id AS key_value,
    count(*) - 1 AS n_removed,
    count(DISTINCT (signup_date, region)) AS n_versions,
    min(ingest_seq) AS kept_seq
FROM raw_users
GROUP BY user_id
HAVING count(*) > 1
UNION ALL
SELECT
    'raw_sessions',
    session_id,
    count(*) - 1,
    count(DISTINCT (user_id, session_date, utm_source, utm_medium, utm_campaign)),
    min(ingest_seq)
FROM raw_sessions
GROUP BY session_id
HAVING count(*) > 1

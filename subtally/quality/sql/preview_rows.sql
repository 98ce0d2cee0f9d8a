SELECT 'raw_users' AS table_name, row_no::INTEGER AS row_no, column_name, value
FROM (
    SELECT
        row_number() OVER (ORDER BY ingest_seq) AS row_no,
        COLUMNS(* EXCLUDE (loaded_at))::VARCHAR
    FROM raw_users
    QUALIFY row_no <= 5
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (row_no)))
UNION ALL
SELECT 'raw_sessions' AS table_name, row_no::INTEGER AS row_no, column_name, value
FROM (
    SELECT
        row_number() OVER (ORDER BY ingest_seq) AS row_no,
        COLUMNS(* EXCLUDE (loaded_at))::VARCHAR
    FROM raw_sessions
    QUALIFY row_no <= 5
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (row_no)))
UNION ALL
SELECT 'raw_plans' AS table_name, row_no::INTEGER AS row_no, column_name, value
FROM (
    SELECT
        row_number() OVER (ORDER BY ingest_seq) AS row_no,
        COLUMNS(* EXCLUDE (loaded_at))::VARCHAR
    FROM raw_plans
    QUALIFY row_no <= 5
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (row_no)))
UNION ALL
SELECT 'raw_subscriptions' AS table_name, row_no::INTEGER AS row_no, column_name, value
FROM (
    SELECT
        row_number() OVER (ORDER BY ingest_seq) AS row_no,
        COLUMNS(* EXCLUDE (loaded_at))::VARCHAR
    FROM raw_subscriptions
    QUALIFY row_no <= 5
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (row_no)))
UNION ALL
SELECT 'raw_invoices' AS table_name, row_no::INTEGER AS row_no, column_name, value
FROM (
    SELECT
        row_number() OVER (ORDER BY ingest_seq) AS row_no,
        COLUMNS(* EXCLUDE (loaded_at))::VARCHAR
    FROM raw_invoices
    QUALIFY row_no <= 5
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (row_no)))
UNION ALL
SELECT 'raw_events' AS table_name, row_no::INTEGER AS row_no, column_name, value
FROM (
    SELECT
        row_number() OVER (ORDER BY
            loaded_at, user_id NULLS FIRST, event_date NULLS FIRST, event_name NULLS FIRST
        ) AS row_no,
        COLUMNS(* EXCLUDE (loaded_at))::VARCHAR
    FROM raw_events
    QUALIFY row_no <= 5
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (row_no)))

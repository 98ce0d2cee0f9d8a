WITH labels AS (
    SELECT 'status' AS column_name, status AS raw_value FROM raw_subscriptions
    UNION ALL
    SELECT 'event_name', event_name FROM raw_events
)
SELECT DISTINCT
    column_name,
    raw_value,
    regexp_replace(
        upper(coalesce(raw_value, 'unknown')), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
    ) AS clean_value,
    count(*) OVER (PARTITION BY column_name, raw_value) AS n_rows,
    count(*) OVER (PARTITION BY column_name, clean_value) AS n_clean_rows
FROM labels

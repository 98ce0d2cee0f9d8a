SELECT
    user_id,
    CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND event_date >= '0001'
        THEN TRY_CAST(event_date AS DATE)::TIMESTAMP
    END AS event_date,
    regexp_replace(
        upper(coalesce(event_name, 'unknown')), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
    ) AS event_name,
    loaded_at
FROM raw_events

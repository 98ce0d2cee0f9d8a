SELECT
    ingest_seq,
    subscription_id,
    user_id,
    plan_id,
    CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND start_date >= '0001'
        THEN TRY_CAST(start_date AS DATE)::TIMESTAMP
    END AS start_date,
    CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND end_date >= '0001'
        THEN TRY_CAST(end_date AS DATE)::TIMESTAMP
    END AS end_date,
    regexp_replace(
        upper(coalesce(status, 'unknown')), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
    ) AS status,
    loaded_at
FROM raw_subscriptions

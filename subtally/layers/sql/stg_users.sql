SELECT
    ingest_seq,
    user_id,
    CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND signup_date >= '0001'
        THEN TRY_CAST(signup_date AS DATE)::TIMESTAMP
    END AS signup_date,
    region,
    loaded_at
FROM raw_users
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY user_id)

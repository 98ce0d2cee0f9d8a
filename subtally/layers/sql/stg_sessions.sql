SELECT
    ingest_seq,
    session_id,
    user_id,
    CASE WHEN regexp_full_match(session_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND session_date >= '0001'
        THEN TRY_CAST(session_date AS DATE)::TIMESTAMP
    END AS session_date,
    utm_source,
    utm_medium,
    utm_campaign,
    loaded_at
FROM raw_sessions
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY session_id)

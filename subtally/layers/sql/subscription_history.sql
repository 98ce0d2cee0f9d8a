SELECT
    subscription_id,
    (row_number() OVER versions)::INTEGER AS version_no,
    plan_id,
    status,
    end_date::DATE AS end_date,
    ingest_seq AS valid_from_seq,
    lead(ingest_seq) OVER versions AS valid_to_seq,
    loaded_at,
    lead(ingest_seq) OVER versions IS NULL AS is_current
FROM (
    SELECT *
    FROM stg_subscriptions
    WHERE subscription_id IS NOT NULL
    WINDOW exports AS (PARTITION BY subscription_id ORDER BY ingest_seq)
    QUALIFY plan_id IS DISTINCT FROM lag(plan_id) OVER exports
        OR status IS DISTINCT FROM lag(status) OVER exports
        OR end_date IS DISTINCT FROM lag(end_date) OVER exports
)
WINDOW versions AS (PARTITION BY subscription_id ORDER BY ingest_seq)

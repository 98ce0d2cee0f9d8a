SELECT
    plan_id,
    plan_name,
    CASE WHEN regexp_full_match(monthly_price, '[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\v]*')
        THEN TRY_CAST(monthly_price AS DECIMAL(18, 2))
    END AS monthly_price
FROM raw_plans
WHERE plan_id IS NOT NULL
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY plan_id)

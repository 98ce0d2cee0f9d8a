SELECT
    ingest_seq,
    invoice_id,
    subscription_id,
    CASE WHEN regexp_full_match(period_start, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND period_start >= '0001'
        THEN TRY_CAST(period_start AS DATE)::TIMESTAMP
    END AS period_start,
    CASE WHEN regexp_full_match(period_end, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND period_end >= '0001'
        THEN TRY_CAST(period_end AS DATE)::TIMESTAMP
    END AS period_end,
    CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND invoice_date >= '0001'
        THEN TRY_CAST(invoice_date AS DATE)::TIMESTAMP
    END AS invoice_date,
    CASE WHEN regexp_full_match(amount, '[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\v]*')
        THEN TRY_CAST(amount AS DECIMAL(18, 2))
    END AS amount,
    is_paid,
    loaded_at
FROM raw_invoices

SELECT
    CASE
        WHEN r.amount IS NULL THEN 'null'
        WHEN regexp_full_match(r.amount, '[\s\v]*[+-]?[0-9]+[\s\v]*') THEN 'integer'
        WHEN regexp_full_match(r.amount, '[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\v]*')
            THEN 'decimal'
        ELSE 'text'
    END AS value_type,
    count(*) AS n_rows,
    count(*) FILTER (s.amount < 0) AS n_negative
FROM raw_invoices r
JOIN stg_invoices s USING (ingest_seq)
GROUP BY ALL

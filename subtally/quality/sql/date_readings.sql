SELECT
    column_name,
    value AS raw_value,
    CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND value >= '0001'
        THEN TRY_CAST(value AS DATE)::TIMESTAMP
    END AS clean_value,
    count(*) AS n_rows
FROM raw_cells
WHERE column_name LIKE '%date' OR column_name LIKE 'period%'
GROUP BY ALL

WITH texts AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name) AS n_values
    FROM raw_cells
    WHERE value IS NOT NULL AND (column_name LIKE '%date' OR column_name LIKE 'period%' OR column_name = 'amount')
),
readings AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND value >= '0001'
            THEN TRY_CAST(value AS DATE)::TIMESTAMP
        END AS day,
        CASE WHEN regexp_full_match(value, '[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\v]*')
            THEN TRY_CAST(value AS DECIMAL(18, 2))
        END AS amount
    FROM texts
)
SELECT table_name, column_name, value AS raw_value, count(*) AS n_rows, count(*) / max(n_values) AS share
FROM readings
WHERE if(column_name = 'amount', amount IS NULL, day IS NULL)
GROUP BY ALL

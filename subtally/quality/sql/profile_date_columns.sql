WITH days AS (
    SELECT
        table_name,
        column_name,
        CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND value >= '0001'
            THEN TRY_CAST(value AS DATE)
        END AS day
    FROM raw_cells
),
samples AS (
    SELECT
        table_name,
        column_name,
        max(value) FILTER (row_no = 1) AS sample_1,
        max(value) FILTER (row_no = 2) AS sample_2,
        max(value) FILTER (row_no = 3) AS sample_3
    FROM preview_rows
    GROUP BY ALL
)
SELECT
    table_name, column_name, data_type, sample_1, sample_2, sample_3,
    count(day) AS n_valid, min(day) AS min_date, max(day) AS max_date
FROM raw_columns
LEFT JOIN samples USING (table_name, column_name)
LEFT JOIN days USING (table_name, column_name)
WHERE column_name IN (
    'signup_date', 'session_date', 'start_date', 'period_start', 'period_end', 'invoice_date', 'event_date'
)
GROUP BY ALL

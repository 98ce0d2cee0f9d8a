SELECT
    table_name,
    string_agg(column_name, ',' ORDER BY column_no) AS column_names,
    (SELECT n_rows FROM load_raw_layer WHERE table_name = replace(c.table_name, 'stg_', 'raw_')) AS n_raw,
    max(n_rows) AS n_rows,
    (SELECT n_rows FROM load_raw_layer WHERE table_name = replace(c.table_name, 'stg_', 'raw_'))
        - max(n_rows) AS n_removed,
    (sum(n_nulls) FILTER (data_type = 'timestamp_ntz'))::BIGINT AS n_null_dates
FROM profile_columns c
GROUP BY table_name

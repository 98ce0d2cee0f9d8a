SELECT
    d.*,
    count(c.table_name) AS n_rows,
    (count(*) OVER (PARTITION BY d.table_name))::INTEGER AS n_cols,
    n_rows - count(value) AS n_nulls,
    ((2000 * n_nulls + n_rows) // nullif(2 * n_rows, 0) * 0.1)::DECIMAL(4, 1) AS null_pct
FROM raw_columns d
LEFT JOIN raw_cells c ON c.table_name = d.table_name AND c.column_name = d.column_name
GROUP BY d.table_name, d.column_name, column_no, data_type

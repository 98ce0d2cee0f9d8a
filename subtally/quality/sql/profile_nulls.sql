SELECT table_name, column_name, n_nulls, null_pct
FROM profile_columns
WHERE n_nulls > 0

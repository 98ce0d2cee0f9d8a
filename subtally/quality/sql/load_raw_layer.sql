SELECT DISTINCT table_name, n_rows, n_cols
FROM load_and_profile_raw

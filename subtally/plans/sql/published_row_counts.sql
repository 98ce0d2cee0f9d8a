SELECT table_name, 'staging' AS layer, n_rows FROM profile_shape
UNION ALL SELECT table_name, 'mart', n_rows FROM marts_layer_summary
UNION ALL SELECT 'check_relationships', 'report', count(*) FROM check_relationships
UNION ALL SELECT 'kpi_report', 'report', count(*) FROM kpi_report

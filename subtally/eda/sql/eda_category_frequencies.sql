SELECT
    column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value NULLS LAST))::INTEGER AS value_rank,
    value,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM staged_cells
WHERE column_name IN ('region', 'utm_source', 'utm_medium', 'utm_campaign', 'status', 'event_name')
GROUP BY column_name, value
QUALIFY value_rank <= 10

SELECT r.amount AS raw_value, s.amount AS clean_value, count(*) AS n_rows
FROM raw_invoices r
JOIN stg_invoices s USING (ingest_seq)
GROUP BY ALL

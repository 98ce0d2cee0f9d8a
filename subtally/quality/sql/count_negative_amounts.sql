SELECT count(*) AS n_rows, count(*) FILTER (amount < 0) AS n_negative
FROM stg_invoices

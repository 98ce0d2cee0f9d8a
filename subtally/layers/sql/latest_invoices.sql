SELECT invoice_id, * EXCLUDE (invoice_id)
FROM stg_invoices
WHERE invoice_id IS NOT NULL
QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY invoice_id)

SELECT
    date_trunc('month', invoice_date)::DATE AS month,
    coalesce(utm_source, 'unknown') AS channel,
    count(*) AS n_invoices,
    sum(revenue)::DECIMAL(28, 2) AS revenue
FROM (
    SELECT invoice_date, revenue, utm_source
    FROM fact_invoices i
    LEFT JOIN stg_sessions s ON s.user_id = i.user_id AND session_date <= invoice_date
    WHERE revenue <> 0
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY session_date DESC, session_id DESC NULLS LAST) = 1
)
GROUP BY ALL

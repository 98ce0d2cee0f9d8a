SELECT
    date_trunc('month', day)::DATE AS month,
    plan_name,
    count(DISTINCT invoice_id) AS n_invoices,
    fsum(revenue::DOUBLE / if(day IS NULL, 1, period_end - period_start)) AS earned
FROM (
    SELECT *, unnest(if(period_end > period_start, range(period_start, period_end, INTERVAL 1 DAY), [NULL])) AS day
    FROM fact_invoices
    WHERE revenue <> 0
)
GROUP BY ALL

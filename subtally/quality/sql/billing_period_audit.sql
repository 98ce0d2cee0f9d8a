SELECT
    invoice_id,
    subscription_id,
    period_start,
    covered_until,
    if(period_start > covered_until, 'gap', 'overlap') AS finding,
    CASE
        WHEN period_start > covered_until THEN period_start - covered_until
        ELSE least(covered_until, period_end) - period_start
    END::INTEGER AS n_days
FROM (
    SELECT *, max(period_end) OVER earlier AS covered_until
    FROM fact_invoices
    WHERE subscription_id IS NOT NULL AND period_end > period_start AND coalesce(amount, 0) >= 0
    WINDOW earlier AS (
        PARTITION BY subscription_id ORDER BY period_start, invoice_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
WHERE period_start <> covered_until

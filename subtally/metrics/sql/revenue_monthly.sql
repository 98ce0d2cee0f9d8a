SELECT
    date_trunc('month', invoice_date)::DATE AS month,
    plan_name,
    count(*) AS n_invoices,
    count(*) - count(amount) AS n_no_amount,
    coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(28, 2) AS billed,
    coalesce(sum(amount) FILTER (amount > 0 AND is_paid), 0)::DECIMAL(28, 2) AS collected,
    (billed - collected)::DECIMAL(28, 2) AS unpaid,
    coalesce(sum(amount) FILTER (amount < 0 AND is_paid), 0)::DECIMAL(28, 2) AS refunded,
    (collected + refunded)::DECIMAL(28, 2) AS revenue,
    collected::DOUBLE / nullif(billed, 0) AS collection_rate
FROM fact_invoices
GROUP BY month, plan_name

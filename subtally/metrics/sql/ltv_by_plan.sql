SELECT
    plan_name,
    count(DISTINCT user_id) FILTER (is_paid AND amount > 0) AS n_payers,
    sum(revenue)::DECIMAL(28, 2) AS revenue,
    sum(revenue)::DOUBLE / nullif(n_payers, 0) AS ltv
FROM fact_invoices
GROUP BY plan_name

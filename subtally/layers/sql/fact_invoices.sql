SELECT
    invoice_id,
    subscription_id,
    user_id,
    plan_id,
    coalesce(plan_name, 'unknown') AS plan_name,
    period_start::DATE AS period_start,
    period_end::DATE AS period_end,
    invoice_date::DATE AS invoice_date,
    amount,
    is_paid,
    if(is_paid AND amount IS NOT NULL, amount, 0)::DECIMAL(18, 2) AS revenue
FROM latest_invoices
LEFT JOIN fact_subscriptions USING (subscription_id)

SELECT
    *,
    EXISTS (SELECT 1 FROM fact_invoices WHERE user_id = u.user_id AND is_paid AND amount > 0) AS is_payer,
    (SELECT coalesce(sum(revenue), 0) FROM fact_invoices WHERE user_id = u.user_id) AS revenue
FROM dim_users u

SELECT *, cumulative_revenue::DOUBLE / cohort_size AS revenue_per_user
FROM (
    SELECT cohort_month, age, cohort_size, (
        SELECT coalesce(sum(revenue), 0)
        FROM dim_users
        JOIN fact_invoices USING (user_id)
        WHERE cohort_month = c.cohort_month AND invoice_date <= c.month_end
    )::DECIMAL(28, 2) AS cumulative_revenue
    FROM cohort_ages c
)

SELECT
    subscription_id,
    user_id,
    plan_id,
    coalesce(plan_name, 'unknown') AS plan_name,
    monthly_price,
    start_date::DATE AS start_date,
    end_date::DATE AS end_date,
    status,
    CASE
        WHEN end_date IS NOT NULL THEN end_date
        WHEN status = 'CHURNED' THEN coalesce(
            (SELECT max(period_end) FROM latest_invoices i WHERE i.subscription_id = s.subscription_id),
            start_date
        )
    END::DATE AS effective_end
FROM stg_subscriptions s
LEFT JOIN dim_plans USING (plan_id)
WHERE subscription_id IS NOT NULL
QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY subscription_id)

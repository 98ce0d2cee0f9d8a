WITH observed AS (
    SELECT
        plan_name,
        coalesce(effective_end <= DATE '2025-09-30', false) AS has_ended,
        (if(has_ended, effective_end, DATE '2025-09-30') - start_date)::INTEGER AS duration_days
    FROM fact_subscriptions
    WHERE start_date <= DATE '2025-09-30' AND coalesce(effective_end > start_date, true)
)
SELECT *, product(1 - n_ended / n_at_risk) OVER (PARTITION BY plan_name ORDER BY duration_days) AS survival
FROM (
    SELECT
        plan_name,
        duration_days,
        (
            SELECT count(*) FROM observed WHERE plan_name = e.plan_name AND duration_days >= e.duration_days
        ) AS n_at_risk,
        n_ended
    FROM (SELECT plan_name, duration_days, count(*) AS n_ended FROM observed WHERE has_ended GROUP BY ALL) e
)

WITH active AS (
    SELECT DISTINCT user_id, month_start AS month, min(month_start) OVER (PARTITION BY user_id) AS first_month
    FROM fact_user_activity
    JOIN dim_date ON activity_date = day
),
compared AS (
    SELECT month, first_month, first_month IS NOT NULL AS is_active, coalesce(was_active, false) AS was_active
    FROM active
    FULL JOIN (SELECT user_id, (month + INTERVAL 1 MONTH)::DATE AS month, true AS was_active FROM active)
        USING (user_id, month)
)
SELECT
    month,
    count(*) FILTER (is_active) AS n_active,
    count(*) FILTER (month = first_month) AS n_new,
    count(*) FILTER (is_active AND was_active) AS n_retained,
    count(*) FILTER (month > first_month AND NOT was_active) AS n_returned,
    count(*) FILTER (was_active AND NOT is_active) AS n_lapsed
FROM (SELECT DISTINCT month_start AS month FROM dim_date)
LEFT JOIN compared USING (month)
GROUP BY month

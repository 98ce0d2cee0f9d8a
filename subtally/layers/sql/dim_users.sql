SELECT
    user_id,
    signup_date::DATE AS signup_date,
    date_trunc('month', signup_date)::DATE AS cohort_month,
    coalesce(region, 'unknown') AS region,
    coalesce(utm_source, 'unknown') AS channel,
    coalesce(utm_medium, 'unknown') AS medium,
    coalesce(utm_campaign, 'unknown') AS campaign
FROM stg_users
LEFT JOIN first_touch_attribution USING (user_id)
WHERE user_id IS NOT NULL

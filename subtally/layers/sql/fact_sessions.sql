SELECT
    session_id,
    user_id,
    session_date::DATE AS session_date,
    utm_source,
    utm_medium,
    utm_campaign,
    coalesce(region, 'unknown') AS region,
    (session_date::DATE - signup_date)::INTEGER AS days_since_signup
FROM stg_sessions
LEFT JOIN dim_users USING (user_id)

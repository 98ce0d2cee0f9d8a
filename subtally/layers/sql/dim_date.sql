SELECT
    day::DATE AS day,
    date_trunc('week', day)::DATE AS week_start,
    date_trunc('month', day)::DATE AS month_start,
    last_day(day) AS month_end
FROM (SELECT unnest(generate_series(min(signup_date), DATE '2025-09-30', INTERVAL 1 DAY)) AS day FROM dim_users)

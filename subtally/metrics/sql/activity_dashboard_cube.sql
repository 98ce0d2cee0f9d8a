SELECT
    month,
    region,
    channel,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT (user_id, activity_date)) AS n_user_days,
    sum(n_events)::BIGINT AS n_events
FROM (SELECT *, date_trunc('month', activity_date)::DATE AS month FROM fact_user_activity)
JOIN dim_users USING (user_id)
WHERE activity_date <= DATE '2025-09-30'
GROUP BY CUBE (month, region, channel)
HAVING count(*) > 0

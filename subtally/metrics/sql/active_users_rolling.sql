SELECT
    day,
    count(DISTINCT user_id) FILTER (activity_date = day) AS dau,
    count(DISTINCT user_id) FILTER (activity_date > day - 7) AS wau,
    count(DISTINCT user_id) AS mau,
    dau / nullif(mau, 0) AS stickiness
FROM dim_date
LEFT JOIN fact_user_activity ON activity_date BETWEEN day - 29 AND day
GROUP BY day

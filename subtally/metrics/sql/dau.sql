SELECT day AS period, count(DISTINCT user_id) AS n_users
FROM dim_date
LEFT JOIN fact_user_activity ON activity_date = day
GROUP BY ALL

SELECT cohort_month, date_diff('month', cohort_month, day)::INTEGER AS age, count(*) AS cohort_size, month_end
FROM dim_users
JOIN dim_date ON day >= cohort_month AND day = month_end
GROUP BY ALL

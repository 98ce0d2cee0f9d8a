SELECT *, n_active / cohort_size AS rate
FROM (
    SELECT cohort_month, age, cohort_size, (
        SELECT count(DISTINCT user_id)
        FROM dim_users
        JOIN fact_user_activity USING (user_id)
        WHERE cohort_month = c.cohort_month AND last_day(activity_date) = c.month_end
    ) AS n_active
    FROM cohort_ages c
)

SELECT
    user_id,
    signup_date,
    day_n,
    coalesce(signup_date + day_n <= DATE '2025-09-30', false) AS is_eligible,
    is_eligible AND EXISTS (
        SELECT 1 FROM fact_user_activity WHERE user_id = u.user_id AND activity_date = signup_date + day_n
    ) AS is_retained
FROM (SELECT *, unnest([7, 30]) AS day_n FROM dim_users) u

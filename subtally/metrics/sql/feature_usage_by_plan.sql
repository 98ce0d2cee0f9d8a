SELECT
    coalesce(plan_name, 'none') AS plan_name,
    event_name,
    sum(n_events)::BIGINT AS n_events,
    count(DISTINCT user_id) AS n_users
FROM (
    SELECT a.*, plan_name
    FROM fact_user_activity a
    LEFT JOIN fact_subscriptions s
        ON s.user_id = a.user_id
        AND start_date <= activity_date
        AND coalesce(effective_end, 'infinity') > activity_date
    QUALIFY row_number() OVER (
        PARTITION BY a.user_id, activity_date, event_name ORDER BY start_date DESC, subscription_id DESC
    ) = 1
)
GROUP BY ALL

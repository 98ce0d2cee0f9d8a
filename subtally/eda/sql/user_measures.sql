SELECT variable, user_id, value
FROM (SELECT unnest(['n_sessions', 'n_events', 'active_days', 'revenue', 'days_to_pay']) AS variable)
LEFT JOIN (
    SELECT
        user_id,
        unnest(['n_sessions', 'n_events', 'active_days', 'revenue', 'days_to_pay']) AS variable,
        unnest([n_sessions, n_events, active_days, revenue, days_to_pay])::DOUBLE AS value
    FROM user_summary
) USING (variable)

SELECT user_id, event_date::DATE AS activity_date, event_name, count(*) AS n_events
FROM stg_events
WHERE user_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY ALL

SELECT user_id, event_date, event_name, loaded_at
FROM raw_events

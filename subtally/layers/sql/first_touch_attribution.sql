SELECT user_id, session_id, session_date::DATE AS session_date, utm_source, utm_medium, utm_campaign
FROM stg_sessions
WHERE user_id IS NOT NULL AND session_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY session_date, session_id NULLS LAST) = 1

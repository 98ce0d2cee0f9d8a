WITH eligible AS (
    SELECT * FROM retention_outcomes WHERE day_n = 30 AND is_eligible
),
adoptions AS (
    SELECT DISTINCT event_name, user_id, is_retained
    FROM eligible
    JOIN fact_user_activity USING (user_id)
    WHERE activity_date - signup_date BETWEEN 0 AND 6
),
adopters AS (
    SELECT event_name, count(*) AS n_adopters, avg(is_retained::INTEGER) AS rate_adopters FROM adoptions GROUP BY ALL
)
SELECT event_name, n_adopters, n_others, rate_adopters, rate_others, rate_adopters - rate_others AS lift
FROM adopters a, LATERAL (
    SELECT count(*) AS n_others, avg(is_retained::INTEGER) AS rate_others
    FROM eligible
    WHERE user_id NOT IN (SELECT user_id FROM adoptions WHERE event_name = a.event_name)
)

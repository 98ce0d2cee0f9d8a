WITH volumes AS (
    SELECT day, (SELECT count(*) FROM stg_events WHERE event_date = day) AS n_events FROM dim_date
),
baselines AS (
    SELECT v.day, v.n_events, if(count(e.day) = 4, median(e.n_events), NULL) AS baseline
    FROM volumes v
    LEFT JOIN volumes e ON v.day - e.day IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT
    *,
    n_events / nullif(baseline, 0) AS ratio,
    coalesce(n_events < 0.5 * baseline OR n_events > 1.5 * baseline, false) AS is_anomaly
FROM baselines

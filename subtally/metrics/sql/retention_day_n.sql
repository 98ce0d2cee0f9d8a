SELECT
    day_n,
    count(*) FILTER (is_eligible) AS n_eligible,
    count(*) FILTER (is_retained) AS n_retained,
    n_retained / nullif(n_eligible, 0) AS rate
FROM (SELECT unnest([7, 30]) AS day_n)
LEFT JOIN retention_outcomes USING (day_n)
GROUP BY day_n

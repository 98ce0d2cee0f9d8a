WITH observed AS (
    SELECT 'amount' AS variable, amount::DECIMAL(26, 5) AS value FROM stg_invoices
    UNION ALL SELECT 'events_per_user', count(*) FROM raw_events WHERE user_id IS NOT NULL GROUP BY user_id
    UNION ALL SELECT unnest(['amount', 'events_per_user']), NULL
),
quartiles AS (
    SELECT variable, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM observed GROUP BY ALL
)
SELECT
    variable,
    count(value) AS n,
    q1::DOUBLE AS q1,
    q3::DOUBLE AS q3,
    (q1 - 1.5 * (q3 - q1))::DOUBLE AS low_fence,
    (q3 + 1.5 * (q3 - q1))::DOUBLE AS high_fence,
    count(*) FILTER (value < q1 - 1.5 * (q3 - q1)) AS n_low,
    count(*) FILTER (value > q3 + 1.5 * (q3 - q1)) AS n_high
FROM observed
JOIN quartiles USING (variable)
GROUP BY variable, q1, q3

WITH observed AS (
    SELECT 'amount' AS variable, amount::DECIMAL(22, 2) AS value FROM stg_invoices
    UNION ALL
    SELECT 'days_since_signup', days_since_signup FROM fact_sessions
),
bins AS (
    SELECT variable, hi, bin::INTEGER AS bin, n_bins,
        (lo + (bin::INTEGER - 1) * (hi - lo) * 0.05)::DECIMAL(20, 4) AS bin_start,
        (lo + bin::INTEGER * (hi - lo) * 0.05)::DECIMAL(20, 4) AS bin_end
    FROM (
        SELECT *, unnest(generate_series(1, n_bins)) AS bin
        FROM (
            SELECT variable, min(value) AS lo, max(value) AS hi, if(lo = hi, 1, 20) AS n_bins
            FROM observed
            WHERE value IS NOT NULL
            GROUP BY variable
        )
    )
)
SELECT b.variable, bin, bin_start, bin_end, count(value) AS n_rows
FROM bins b
LEFT JOIN observed o ON o.variable = b.variable AND value >= bin_start AND (value < bin_end OR bin = n_bins)
GROUP BY ALL

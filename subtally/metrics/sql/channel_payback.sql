WITH entries AS (
    SELECT channel, date_trunc('month', day)::DATE AS month, earned, charged
    FROM (
        SELECT channel, invoice_date AS day, revenue AS earned, 0 AS charged
        FROM fact_invoices
        JOIN dim_users USING (user_id)
        WHERE revenue <> 0
        UNION ALL
        SELECT coalesce(channel, 'unknown'), spend_date, 0, spend FROM raw_channel_spend WHERE spend <> 0
    )
    WHERE day IS NULL OR day <= DATE '2025-09-30'
),
months AS (
    SELECT channel, unnest(generate_series(min(month), DATE '2025-09-30', INTERVAL 1 MONTH))::DATE AS month
    FROM entries
    GROUP BY channel
    UNION
    SELECT channel, month FROM entries
),
totals AS (
    SELECT
        m.channel,
        m.month,
        coalesce(sum(earned), 0)::DECIMAL(28, 2) AS revenue,
        coalesce(sum(charged), 0)::DECIMAL(28, 2) AS spend
    FROM months m
    LEFT JOIN entries e ON e.channel = m.channel AND e.month IS NOT DISTINCT FROM m.month
    GROUP BY m.channel, m.month
)
SELECT *, (sum(revenue - spend) OVER (PARTITION BY channel ORDER BY month NULLS FIRST))::DECIMAL(28, 2) AS balance
FROM totals

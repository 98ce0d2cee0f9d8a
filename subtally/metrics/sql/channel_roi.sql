WITH earned AS (
    SELECT channel, count(*) FILTER (is_payer) AS payers, sum(revenue) AS paid FROM customers GROUP BY ALL
),
spent AS (
    SELECT coalesce(channel, 'unknown') AS channel, sum(spend) AS charged FROM raw_channel_spend GROUP BY ALL
)
SELECT
    channel,
    coalesce(payers, 0) AS n_payers,
    coalesce(paid, 0)::DECIMAL(28, 2) AS revenue,
    charged::DECIMAL(28, 2) AS spend,
    (revenue - spend)::DOUBLE / nullif(spend, 0) AS roi,
    spend::DOUBLE / nullif(n_payers, 0) AS cost_per_payer
FROM earned
FULL JOIN spent USING (channel)

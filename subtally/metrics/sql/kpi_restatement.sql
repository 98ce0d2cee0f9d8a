-- Every month is looked at twice: with the rows loaded before its close, and with all rows.
WITH views AS (
    SELECT DISTINCT
        month_start AS month, is_latest, if(is_latest, 'infinity'::TIMESTAMP, month_start + INTERVAL 1 MONTH) AS cutoff
    FROM dim_date, (VALUES (false), (true)) sides(is_latest)
),
seen_invoices AS (
    SELECT * FROM views JOIN stg_invoices ON loaded_at < cutoff
    WHERE invoice_id IS NOT NULL
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY month, is_latest, invoice_id)
),
seen_prices AS (
    SELECT month, is_latest, plan_id,
        CASE WHEN regexp_full_match(monthly_price, '[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\v]*')
            THEN TRY_CAST(monthly_price AS DECIMAL(18, 2))
        END AS price
    FROM views JOIN raw_plans ON loaded_at < cutoff
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY month, is_latest, plan_id)
),
seen_subscriptions AS (
    SELECT month, is_latest, price, start_date,
        coalesce(end_date, if(status = 'CHURNED', coalesce(billed_until, start_date), NULL), 'infinity') AS ending
    FROM views
    JOIN stg_subscriptions ON loaded_at < cutoff
    LEFT JOIN seen_prices USING (month, is_latest, plan_id)
    LEFT JOIN (
        SELECT month, is_latest, subscription_id, max(period_end) AS billed_until FROM seen_invoices GROUP BY ALL
    ) USING (month, is_latest, subscription_id)
    WHERE subscription_id IS NOT NULL
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY month, is_latest, subscription_id)
),
figures(month, is_latest, metric, figure) AS (
    SELECT month, is_latest, unnest(['revenue', 'mrr', 'churned', 'mau']), 0::DECIMAL(28, 2) FROM views
    UNION ALL
    SELECT month, is_latest, 'revenue', amount FROM seen_invoices
    WHERE is_paid AND date_trunc('month', invoice_date) = month
    UNION ALL
    SELECT month, is_latest, 'mrr', price FROM seen_subscriptions
    WHERE start_date <= last_day(month) AND ending > last_day(month)
    UNION ALL
    SELECT month, is_latest, 'churned', 1 FROM seen_subscriptions
    WHERE start_date < month AND ending BETWEEN month AND last_day(month)
    UNION ALL
    SELECT month, is_latest, 'mau', count(DISTINCT user_id)
    FROM stg_events JOIN dim_date ON event_date = day JOIN views ON month = month_start AND loaded_at < cutoff
    GROUP BY month, is_latest
)
SELECT
    month,
    metric,
    (sum(figure) FILTER (NOT is_latest))::DECIMAL(28, 2) AS at_close,
    (sum(figure) FILTER (is_latest))::DECIMAL(28, 2) AS latest,
    (latest - at_close)::DECIMAL(28, 2) AS difference
FROM figures
GROUP BY month, metric

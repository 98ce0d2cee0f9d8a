SELECT 'conversion_rate' AS metric, channel AS dimension, DATE '2025-09-30' AS period, conversion_rate AS value
FROM conversion_by_channel
UNION ALL SELECT 'retention', 'day_' || day_n, DATE '2025-09-30', rate FROM retention_day_n
UNION ALL SELECT 'ltv', plan_name, DATE '2025-09-30', ltv FROM ltv_by_plan
UNION ALL SELECT 'churn_rate', 'all', month, rate FROM churn_monthly
UNION ALL SELECT 'mrr', 'all', month, mrr::DOUBLE FROM mrr_monthly
UNION ALL SELECT 'mrr_growth', 'all', month, growth FROM mrr_growth
UNION ALL SELECT 'dau', 'all', period, n_users FROM dau
UNION ALL SELECT 'wau', 'all', period, n_users FROM wau
UNION ALL SELECT 'mau', 'all', period, n_users FROM mau

SELECT month, mrr, lag(mrr) OVER (ORDER BY month) AS previous_mrr, mrr::DOUBLE / nullif(previous_mrr, 0) - 1 AS growth
FROM mrr_monthly

SELECT channel, count(*) AS n_users, count(*) FILTER (is_payer) AS n_payers, n_payers / n_users AS conversion_rate
FROM customers
GROUP BY channel

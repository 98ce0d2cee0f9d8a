SELECT
    (3 - grouping(channel) - grouping(medium) - grouping(campaign))::INTEGER AS depth,
    channel,
    medium,
    campaign,
    count(*) AS n_users,
    count(*) FILTER (is_payer) AS n_payers,
    n_payers / n_users AS conversion_rate,
    sum(revenue)::DECIMAL(28, 2) AS revenue
FROM customers
GROUP BY ROLLUP (channel, medium, campaign)
HAVING count(*) > 0

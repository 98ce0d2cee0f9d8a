SELECT
    channel,
    n_users,
    conversion_rate AS rate,
    (all_users - n_users)::BIGINT AS n_others,
    (all_payers - n_payers) / nullif(n_others, 0) AS rate_others,
    (rate - rate_others) / nullif(sqrt(p * (1 - p) * (1 / n_users + 1 / nullif(n_others, 0))), 0) AS z_score,
    coalesce(abs(z_score) > 1.96, false) AS is_significant
FROM (
    SELECT *, sum(n_users) OVER () AS all_users, sum(n_payers) OVER () AS all_payers, all_payers / all_users AS p
    FROM conversion_by_channel
)

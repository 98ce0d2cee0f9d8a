SELECT
    *,
    (dense_rank() OVER (ORDER BY n_users DESC))::INTEGER AS users_rank,
    (dense_rank() OVER (ORDER BY n_payers DESC))::INTEGER AS payers_rank
FROM (SELECT region, count(*) AS n_users, count(*) FILTER (is_payer) AS n_payers FROM customers GROUP BY region)
QUALIFY users_rank <= 5 OR payers_rank <= 5

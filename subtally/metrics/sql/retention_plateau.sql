WITH ages AS (
    SELECT *, rate - lag(rate) OVER (ORDER BY age) AS delta
    FROM (
        SELECT
            age,
            sum(cohort_size)::BIGINT AS n_users,
            sum(n_active)::BIGINT AS n_active,
            sum(n_active) / sum(cohort_size) AS rate
        FROM retention_cohort_matrix
        GROUP BY age
    )
)
SELECT
    *,
    coalesce((SELECT bool_and(round(abs(delta), 9) <= 0.02) FROM ages WHERE age > a.age), false) AS is_plateau
FROM ages a

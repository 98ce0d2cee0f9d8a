SELECT
    a.variable AS variable_a,
    b.variable AS variable_b,
    count(a.value + b.value) AS n,
    if(isfinite(corr(a.value, b.value)), corr(a.value, b.value), NULL) AS correlation
FROM user_measures a
JOIN user_measures b ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.variable < b.variable
GROUP BY ALL

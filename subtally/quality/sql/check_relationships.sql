SELECT
    'stg_sessions' AS child_table,
    'user_id' AS key_column,
    'stg_users' AS parent_table,
    count(*) AS n_child,
    count(*) - count(user_id) AS n_null_keys,
    (SELECT count(user_id) FROM stg_sessions ANTI JOIN stg_users USING (user_id)) AS n_orphans,
    (
        SELECT count(user_id)
        FROM (SELECT user_id FROM stg_users GROUP BY ALL HAVING count(*) > 1)
    ) AS n_repeated_parent_keys
FROM stg_sessions
UNION ALL
SELECT
    'stg_subscriptions' AS child_table,
    'user_id' AS key_column,
    'stg_users' AS parent_table,
    count(*) AS n_child,
    count(*) - count(user_id) AS n_null_keys,
    (SELECT count(user_id) FROM stg_subscriptions ANTI JOIN stg_users USING (user_id)) AS n_orphans,
    (
        SELECT count(user_id)
        FROM (SELECT user_id FROM stg_users GROUP BY ALL HAVING count(*) > 1)
    ) AS n_repeated_parent_keys
FROM stg_subscriptions
UNION ALL
SELECT
    'stg_events' AS child_table,
    'user_id' AS key_column,
    'stg_users' AS parent_table,
    count(*) AS n_child,
    count(*) - count(user_id) AS n_null_keys,
    (SELECT count(user_id) FROM stg_events ANTI JOIN stg_users USING (user_id)) AS n_orphans,
    (
        SELECT count(user_id)
        FROM (SELECT user_id FROM stg_users GROUP BY ALL HAVING count(*) > 1)
    ) AS n_repeated_parent_keys
FROM stg_events
UNION ALL
SELECT
    'stg_subscriptions' AS child_table,
    'plan_id' AS key_column,
    'raw_plans' AS parent_table,
    count(*) AS n_child,
    count(*) - count(plan_id) AS n_null_keys,
    (SELECT count(plan_id) FROM stg_subscriptions ANTI JOIN raw_plans USING (plan_id)) AS n_orphans,
    (
        SELECT count(plan_id)
        FROM (SELECT plan_id FROM raw_plans GROUP BY ALL HAVING count(*) > 1)
    ) AS n_repeated_parent_keys
FROM stg_subscriptions
UNION ALL
SELECT
    'stg_invoices' AS child_table,
    'subscription_id' AS key_column,
    'stg_subscriptions' AS parent_table,
    count(*) AS n_child,
    count(*) - count(subscription_id) AS n_null_keys,
    (SELECT count(subscription_id) FROM stg_invoices ANTI JOIN stg_subscriptions USING (subscription_id)) AS n_orphans,
    (
        SELECT count(subscription_id)
        FROM (SELECT subscription_id FROM stg_subscriptions GROUP BY ALL HAVING count(*) > 1)
    ) AS n_repeated_parent_keys
FROM stg_invoices

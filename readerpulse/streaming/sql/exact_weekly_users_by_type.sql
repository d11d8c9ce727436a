SELECT date_trunc('week', date)::DATE + 6 AS week_end, user_type,
    count(DISTINCT user_id) AS active_users
FROM user_types, unnest(['All User Types', user_type_2]) types (user_type)
WHERE date IS NOT NULL AND user_id IS NOT NULL AND user_type IS NOT NULL
GROUP BY ALL

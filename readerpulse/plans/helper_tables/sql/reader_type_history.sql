WITH days AS (
    SELECT user_id, date,
        arg_max(reader_type, list_position(['anon', 'registered', 'subscriber'], reader_type))
            AS reader_type
    FROM reader_activity
    WHERE user_id IS NOT NULL AND date IS NOT NULL
        AND reader_type IN ('anon', 'registered', 'subscriber')
    GROUP BY user_id, date
),
islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY user_id ORDER BY date)
            - row_number() OVER (PARTITION BY user_id, reader_type ORDER BY date) AS island
    FROM days
)
SELECT user_id, min(date) AS valid_from,
    lead(min(date)) OVER (PARTITION BY user_id ORDER BY min(date)) AS valid_to,
    reader_type, count(*) AS active_days
FROM islands
GROUP BY user_id, reader_type, island

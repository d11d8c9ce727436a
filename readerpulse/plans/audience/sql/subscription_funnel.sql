WITH seen AS (
    SELECT *
    FROM reader_activity
    WHERE user_id IS NOT NULL AND date IS NOT NULL
        AND reader_type IN ('anon', 'registered', 'subscriber')
),
entrants AS (
    SELECT user_id, min(date) AS entered_on,
        min(date) FILTER (reader_type = 'registered') AS registered_on
    FROM seen
    GROUP BY user_id
    HAVING min(date) FILTER (reader_type = 'anon') = min(date)
),
journeys AS (
    SELECT *,
        (
            SELECT min(date)
            FROM seen s
            WHERE s.user_id = e.user_id AND reader_type = 'subscriber' AND date >= registered_on
        ) AS subscribed_on
    FROM entrants e
)
SELECT date_trunc('month', entered_on)::DATE AS cohort_month, count(*) AS anonymous_users,
    count(registered_on) AS registered_users, count(subscribed_on) AS subscribed_users,
    median((subscribed_on - entered_on)::DOUBLE) AS median_days_to_subscribe
FROM journeys
GROUP BY cohort_month

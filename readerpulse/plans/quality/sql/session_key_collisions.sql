WITH pairs AS (
    SELECT DISTINCT date_trunc('month', date)::DATE AS month_start, user_id, session_index,
        user_id || session_index::VARCHAR AS joined_key
    FROM pageviews
    WHERE date IS NOT NULL AND user_id IS NOT NULL AND session_index IS NOT NULL
)
SELECT month_start, count(*) AS pair_sessions, count(DISTINCT joined_key) AS joined_sessions,
    count(DISTINCT joined_key) FILTER (sharing > 1) AS colliding_keys,
    pair_sessions - joined_sessions AS lost_sessions
FROM (SELECT *, count(*) OVER (PARTITION BY month_start, joined_key) AS sharing FROM pairs)
GROUP BY month_start

WITH months AS (
    SELECT year(date) AS year, month(date) AS month, count(DISTINCT user_id) AS readers,
        count(DISTINCT pageview_id) AS pv,
        count(DISTINCT user_id || session_index::VARCHAR) AS sessions
    FROM pageviews
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
    m.sessions / nullif(m.readers, 0) AS sessions_per_reader,
    m.pv / nullif(m.sessions, 0) AS pages_per_session,
    avg(so_far.readers) AS ytd_readers,
    sum(so_far.pv)::BIGINT AS ytd_pv,
    sum(so_far.sessions)::BIGINT AS ytd_sessions,
    sum(so_far.sessions) / nullif(sum(so_far.readers), 0) AS ytd_sessions_per_reader,
    sum(so_far.pv) / nullif(sum(so_far.sessions), 0) AS ytd_pages_per_session
FROM months m
JOIN months so_far ON so_far.year = m.year AND so_far.month <= m.month
GROUP BY ALL

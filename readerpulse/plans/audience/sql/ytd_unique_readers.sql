WITH seen AS (
    SELECT DISTINCT channel, year(date) AS year, month(date) AS month, user_id
    FROM ${channel_readers}
),
months AS (SELECT channel, year, month, count(*) AS readers FROM seen GROUP BY ALL)
SELECT m.*,
    count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (s.month < m.month)
        AS first_time_readers,
    count(DISTINCT user_id) AS ytd_readers
FROM months m
JOIN seen s ON s.channel = m.channel AND s.year = m.year AND s.month <= m.month
GROUP BY m.channel, m.year, m.month, m.readers

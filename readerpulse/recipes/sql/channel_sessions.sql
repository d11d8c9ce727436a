SELECT session_channel_2, count(DISTINCT user_id || session_index::VARCHAR) AS sessions
FROM pageviews
GROUP BY session_channel_2

SELECT user_id, session_index, date AS first_date, pageview_id AS first_session_pv,
    session_channel_3 AS landing_channel,
    max(date) OVER (PARTITION BY user_id, session_index) AS last_date
FROM pageviews
WHERE user_id IS NOT NULL AND session_index IS NOT NULL AND date IS NOT NULL
    AND pageview_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, session_index
    ORDER BY date, agent_day_session_pageview_index NULLS LAST, pageview_id,
        session_channel_3 NULLS LAST
) = 1

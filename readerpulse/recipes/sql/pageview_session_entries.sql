SELECT pageview_id, user_id, session_index,
    first_value(pageview_id) OVER in_order AS entry_pageview,
    first_value(session_channel_3) OVER in_order AS entry_channel
FROM pageviews
WINDOW in_order AS (
    PARTITION BY user_id, session_index
    ORDER BY date NULLS FIRST, agent_day_session_pageview_index NULLS FIRST,
        pageview_id NULLS FIRST, session_channel_3 NULLS FIRST
)

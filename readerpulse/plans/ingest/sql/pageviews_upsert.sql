SELECT *
FROM pageviews
WHERE pageview_id IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY pageview_id, date
    ORDER BY loaded_at DESC, session_channel_2 DESC NULLS LAST, session_channel_3 DESC NULLS LAST,
        user_id DESC NULLS LAST, session_index DESC NULLS LAST,
        agent_day_session_pageview_index DESC NULLS LAST
) = 1

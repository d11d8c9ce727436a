WITH views AS (
    SELECT *,
        first_value(session_channel_2) OVER (
            PARTITION BY user_id, session_index
            ORDER BY date, agent_day_session_pageview_index NULLS LAST, pageview_id,
                session_channel_2 NULLS LAST
        ) AS entry_channel
    FROM pageviews
    WHERE user_id IS NOT NULL AND session_index IS NOT NULL AND pageview_id IS NOT NULL
        AND date IS NOT NULL
),
clicked AS (
    SELECT user_id, session_index, sum(clicks) AS clicks
    FROM (SELECT DISTINCT user_id, session_index, pageview_id FROM views)
    JOIN ${site_events_once} USING (pageview_id)
    GROUP BY ALL
)
SELECT user_id, session_index, min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT pageview_id) AS num_pv, entry_channel,
    coalesce(clicks, 0)::BIGINT AS num_pclicks
FROM views
LEFT JOIN clicked USING (user_id, session_index)
GROUP BY ALL

WITH pairs AS (
    SELECT date, pageview_id, agent_id, session_index, agent_day_session_pageview_index,
        session_channel_3,
        first_value({'id': pageview_id, 'url': url.raw}) OVER (
            PARTITION BY agent_id, session_index
            ORDER BY agent_day_session_pageview_index NULLS FIRST, date, pageview_id,
                url.raw NULLS FIRST
        ) AS landing
    FROM ${site_events}
    JOIN pageviews USING (pageview_id, date)
)
SELECT * EXCLUDE (session_channel_3, landing),
    landing.id AS first_session_pv,
    landing.url AS first_session_url,
    coalesce(
        if(landing.url LIKE '%daily-brief%', 'Daily Brief', NULL),
        if(landing.url LIKE '%edit_promo_%', 'Promo Emails', NULL),
        session_channel_3
    ) AS session_channel_4
FROM pairs

WITH views AS (
    SELECT pageview_id, date, session_channel_2, min(ga_id) AS ga_id, sum(clicks) AS clicks
    FROM ${pageviews_upsert}
    JOIN ${site_events_once} USING (pageview_id, date)
    WHERE pageview_id <> '' AND agent_id <> ''
    GROUP BY ALL
)
SELECT date, session_channel_2,
    coalesce(pages.content_type_1, 'Other') AS content_type_1,
    coalesce(pages.content_type_2, 'Other') AS content_type_2,
    count(*) AS num_pv, count(*) FILTER (clicks > 0) AS clicked_pv,
    sum(clicks)::BIGINT AS num_pclicks
FROM views
LEFT JOIN ${page_content_types} pages USING (ga_id)
GROUP BY ALL

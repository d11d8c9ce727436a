WITH page_events AS (
    SELECT * FROM main.page_events WHERE _pt::DATE BETWEEN DATE '2022-11-24' AND DATE '2022-11-28'
),
views AS (
    SELECT date, pageview_id, min(session_channel_4) AS session_channel_4
    FROM ${pageview_first_touch}
    GROUP BY date, pageview_id
)
SELECT date, session_channel_4, count(DISTINCT pageview_id) AS num_pv,
    sum(clicks)::BIGINT AS num_pclicks
FROM views
JOIN ${site_events_once} USING (pageview_id, date)
GROUP BY ALL
ORDER BY date, session_channel_4 NULLS FIRST

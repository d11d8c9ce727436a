WITH page_events AS (
    SELECT * FROM main.page_events WHERE _pt::DATE BETWEEN DATE '2022-11-24' AND DATE '2022-11-28'
),
clicked AS (
    SELECT pageview_id, sum(num_pclicks) AS clicks FROM ${pageview_product_clicks} GROUP BY ALL
)
SELECT date, session_channel_4, count(DISTINCT pageview_id) AS num_pv,
    sum(clicks)::BIGINT AS num_pclicks
FROM ${pageview_first_touch}
LEFT JOIN clicked USING (pageview_id)
GROUP BY ALL
ORDER BY date, session_channel_4 NULLS FIRST

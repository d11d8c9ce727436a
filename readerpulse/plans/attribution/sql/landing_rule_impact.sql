WITH pairs AS (
    SELECT date, pageview_id, event_id, clicks, session_channel_3,
        first_value(url.raw) OVER (
            PARTITION BY agent_id, session_index
            ORDER BY agent_day_session_pageview_index NULLS FIRST, date, pageview_id,
                url.raw NULLS FIRST
        ) AS landing
    FROM ${site_events}
    JOIN pageviews USING (pageview_id, date)
),
labelled AS (
    SELECT DISTINCT date_trunc('month', date)::DATE AS month_start, pageview_id, event_id, clicks,
        CASE
            WHEN landing LIKE '%daily-brief%' THEN 'Daily Brief'
            WHEN landing LIKE '%edit_promo_%' THEN 'Promo Emails'
            ELSE session_channel_3
        END AS current_channel,
        CASE
            WHEN landing LIKE '%edit_promo_%' THEN 'Promo Emails'
            WHEN landing LIKE '%daily-brief%' THEN 'Daily Brief'
            WHEN landing LIKE '%gift-finder%' THEN 'Gift Finder'
            WHEN landing LIKE '%weekend%picks%' THEN 'Weekend Picks'
            ELSE session_channel_3
        END AS proposed_channel
    FROM pairs
)
SELECT month_start, current_channel, proposed_channel,
    current_channel IS DISTINCT FROM proposed_channel AS moved,
    count(DISTINCT pageview_id) AS num_pv, sum(clicks)::BIGINT AS num_pclicks
FROM labelled
GROUP BY ALL

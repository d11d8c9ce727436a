WITH landings AS (
    SELECT user_id, session_index, pageview_id
    FROM pageviews
    WHERE pageview_id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, session_index
        ORDER BY date, agent_day_session_pageview_index NULLS LAST, pageview_id
    ) = 1
),
pages AS (SELECT pageview_id, min(ga_id) AS ga_id FROM ${site_events} GROUP BY ALL)
SELECT date_trunc('month', first_date)::DATE AS month_start, ga_id, count(*) AS sessions,
    count(*) FILTER (s.num_pv = 1) AS bounced_sessions,
    count(*) FILTER (s.num_pclicks > 0) AS clicking_sessions,
    sum(s.num_pv)::BIGINT AS num_pv, sum(s.num_pclicks)::BIGINT AS num_pclicks,
    avg((s.num_pv = 1)::INTEGER) AS bounce_rate, avg(s.num_pclicks) AS clicks_per_session
FROM ${session_summary} s
JOIN landings USING (user_id, session_index)
LEFT JOIN pages USING (pageview_id)
GROUP BY ALL

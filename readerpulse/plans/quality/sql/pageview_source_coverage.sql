WITH sightings AS (
    SELECT pageview_id, date, 'pageviews' AS source FROM pageviews
    UNION ALL SELECT pageview_id, date, 'user_types' FROM user_types
    UNION ALL SELECT pageview_id, date, 'events' FROM ${site_events}
),
ids AS (
    SELECT min(date) AS first_date, count(DISTINCT date) AS dates, list(source) AS sources
    FROM sightings
    WHERE pageview_id IS NOT NULL AND date IS NOT NULL
    GROUP BY pageview_id
)
SELECT date_trunc('week', first_date)::DATE + 6 AS week_end,
    list_contains(sources, 'pageviews') AS in_pageviews,
    list_contains(sources, 'user_types') AS in_user_types,
    list_contains(sources, 'events') AS in_events,
    count(*) AS num_pv, count(*) FILTER (dates > 1) AS several_dates
FROM ids
GROUP BY ALL

WITH views AS (
    SELECT pageview_id, date, user_id, session_channel_2
    FROM pageviews
    WHERE pageview_id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY pageview_id, date
        ORDER BY loaded_at DESC, session_channel_2 DESC NULLS LAST, user_id DESC NULLS LAST
    ) = 1
),
tracked AS ${site_events_once}
SELECT v.*,
    (SELECT max(user_type_2) FROM user_types t WHERE t.pageview_id = v.pageview_id) AS user_type,
    EXISTS (
        FROM ${tiered_entitlements} e WHERE e.pageview_id = v.pageview_id AND e.dt = v.date
    ) AS entitled,
    (SELECT min(ga_id) FROM tracked e WHERE e.pageview_id = v.pageview_id AND e.date = v.date)
        AS ga_id,
    (
        SELECT coalesce(sum(clicks), 0)::BIGINT
        FROM tracked e
        WHERE e.pageview_id = v.pageview_id AND e.date = v.date
    ) AS num_pclicks
FROM views v

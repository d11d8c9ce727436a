SELECT pageview_id, date, user_id,
    (
        SELECT nullif(sum(clicks), 0)::BIGINT
        FROM ${site_events} e
        WHERE e.pageview_id = p.pageview_id
    ) AS num_pclicks
FROM pageviews p

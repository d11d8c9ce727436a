SELECT _pt::DATE AS date,
    CASE
        WHEN coalesce(pageview_id, '') = '' THEN 'no_pageview_id'
        WHEN coalesce(agent_id, '') = '' THEN 'no_agent_id'
        WHEN coalesce(source_app, '') = '' THEN 'no_source_app'
        ELSE 'accepted'
    END AS status,
    count(*) AS event_count,
    sum(coalesce(len(interactions), 0))::BIGINT AS interaction_count
FROM (SELECT DISTINCT ON (event_id) * FROM page_events)
GROUP BY ALL

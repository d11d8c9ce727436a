SELECT event_id, position::INTEGER AS click_position, date, pageview_id, agent_id, ga_id,
    (entry).module.element.name AS element_name
FROM (
    SELECT *, unnest(interactions) AS entry, generate_subscripts(interactions, 1) AS position
    FROM ${site_events_once}
)
WHERE element_name LIKE '%outbound_product%'

SELECT event_id, position::INTEGER AS position, (entry).module.name AS module_name,
    (entry).module.element.name AS element_name
FROM (
    SELECT event_id, unnest(interactions) AS entry, generate_subscripts(interactions, 1) AS position
    FROM page_events
)

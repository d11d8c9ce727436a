-- The events that have an agent, a page and a time.
SELECT event_id, agent_id, ga_id, event_time
FROM ${site_events_once}
WHERE agent_id IS NOT NULL AND ga_id IS NOT NULL AND event_time IS NOT NULL

-- The events to be scored for a product click, and whether they hold one.
SELECT event_id, clicks > 0 AS clicked FROM ${site_events_once} WHERE date > DATE '2022-09-25'

SELECT event_id, url.raw AS raw_url, interactions[1].module.element.name AS first_element
FROM page_events

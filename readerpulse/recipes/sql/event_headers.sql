SELECT * EXCLUDE (url, interactions) FROM page_events

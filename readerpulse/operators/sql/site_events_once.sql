-- The events of the site's own apps without redelivered copies.
SELECT * FROM ${site_events} QUALIFY row_number() OVER (PARTITION BY event_id) = 1

SELECT event_id, _pt::DATE AS date, event_time::DATE AS device_date FROM page_events

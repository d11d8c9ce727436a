SELECT event_id, _pt, source_app FROM ${site_events}

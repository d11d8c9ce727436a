SELECT pageview_id, user_id || session_index::VARCHAR AS session_key FROM pageviews

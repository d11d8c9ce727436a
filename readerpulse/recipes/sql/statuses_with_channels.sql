SELECT DISTINCT pageview_id, user_id, user_type_2 AS user_type, session_channel_2, week_end
FROM user_types
LEFT JOIN (
    SELECT DISTINCT pageview_id, session_channel_2, date_trunc('week', date)::DATE + 6 AS week_end
    FROM pageviews
) USING (pageview_id)

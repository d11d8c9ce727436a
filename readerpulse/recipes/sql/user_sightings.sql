SELECT 'pageviews' AS seen_in, user_id, date FROM pageviews
UNION ALL SELECT 'user_types', user_id, date FROM user_types
UNION ALL SELECT 'reader_activity', user_id, date FROM reader_activity

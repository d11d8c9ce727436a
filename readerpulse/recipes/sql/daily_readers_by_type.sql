SELECT date,
    count(DISTINCT user_id) FILTER (reader_type = 'anon') AS anon,
    count(DISTINCT user_id) FILTER (reader_type = 'registered') AS registered,
    count(DISTINCT user_id) FILTER (reader_type = 'subscriber') AS subscriber
FROM reader_activity
GROUP BY date

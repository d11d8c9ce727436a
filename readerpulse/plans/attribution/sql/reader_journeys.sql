-- Each reader's channels in order, up to the day before subscribing if they ever do.
SELECT user_id, converted_on IS NOT NULL AS converts,
    list(session_channel_2 ORDER BY date, session_index, session_channel_2) AS channels
FROM (SELECT DISTINCT user_id, date, session_index, session_channel_2 FROM pageviews)
LEFT JOIN ${conversions} USING (user_id)
WHERE user_id IS NOT NULL AND date IS NOT NULL AND session_index IS NOT NULL
    AND session_channel_2 IS NOT NULL AND coalesce(date < converted_on, true)
GROUP BY ALL

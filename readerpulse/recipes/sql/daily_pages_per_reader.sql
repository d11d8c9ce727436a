SELECT date, count(DISTINCT pageview_id) / nullif(count(DISTINCT user_id), 0) AS pages_per_reader
FROM pageviews
GROUP BY date

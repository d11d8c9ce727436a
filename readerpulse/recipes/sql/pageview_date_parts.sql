SELECT pageview_id, year(date) AS year, month(date) AS month, dayofweek(date) + 1 AS weekday
FROM pageviews

SELECT pageview_id, date, date + 91 AS in_lookback_until, last_day(date) + 1 AS month_closes_on
FROM pageviews

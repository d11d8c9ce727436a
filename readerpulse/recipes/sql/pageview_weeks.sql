SELECT pageview_id, date, date + (7 - isodow(date))::INTEGER AS week_end FROM pageviews

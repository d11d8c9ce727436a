SELECT date, pageview_id, sum(clicks)::BIGINT AS num_pclicks
FROM ${site_events}
GROUP BY date, pageview_id
HAVING sum(clicks) > 0

SELECT date, ga_id, sum(clicks)::BIGINT AS num_pclicks
FROM ${site_events_once}
WHERE clicks > 0
GROUP BY date, ga_id

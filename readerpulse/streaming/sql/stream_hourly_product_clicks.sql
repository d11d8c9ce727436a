SELECT time_bucket(INTERVAL 30 MINUTE, event_time) - to_minutes(earlier) AS window_start,
    source_app, count(*) AS event_count, sum(clicks)::BIGINT AS num_pclicks
FROM ${site_events_once}, unnest([0, 30]) starts (earlier)
WHERE event_time IS NOT NULL
GROUP BY ALL

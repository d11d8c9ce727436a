WITH pairs AS (
    SELECT date, pageview_id, clicks,
        count(*) OVER (PARTITION BY date, pageview_id) AS pairs_of_id,
        row_number() OVER (PARTITION BY event_id) AS nth_of_event
    FROM ${site_events}
    JOIN pageviews USING (pageview_id, date)
)
SELECT date, count(*) AS joined_rows, count(DISTINCT pageview_id) AS num_pv,
    count(DISTINCT pageview_id) FILTER (pairs_of_id > 1) AS multiplied_pv,
    sum(clicks)::BIGINT AS joined_clicks,
    (sum(clicks) FILTER (nth_of_event = 1))::BIGINT AS true_clicks
FROM pairs
GROUP BY date

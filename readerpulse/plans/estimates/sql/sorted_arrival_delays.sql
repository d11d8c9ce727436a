SELECT date_trunc('month', _pt)::DATE AS month_start, source_app,
    list_sort(list((epoch_us(_pt) - epoch_us(event_time)) / 1000000)) AS delays
FROM page_events
WHERE event_time IS NOT NULL
GROUP BY ALL

WITH marked AS (
    SELECT agent_id, event_time,
        event_time - INTERVAL 30 MINUTE
            > lag(event_time) OVER (PARTITION BY agent_id ORDER BY event_time) AS after_pause
    FROM ${site_events_once}
    WHERE agent_id IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY agent_id ORDER BY event_time) AS visit
    FROM marked
)
SELECT agent_id, min(event_time) AS visit_start, max(event_time) AS visit_end,
    count(*) AS event_count
FROM numbered
GROUP BY agent_id, visit

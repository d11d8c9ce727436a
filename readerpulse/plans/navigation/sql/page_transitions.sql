WITH neighbours AS (
    SELECT agent_id, ga_id AS from_ga_id, lead(ga_id) OVER in_order AS to_ga_id,
        lead(event_time) OVER in_order <= event_time + INTERVAL 30 MINUTE AS same_visit
    FROM ${located_events}
    WINDOW in_order AS (PARTITION BY agent_id ORDER BY event_time, event_id)
)
SELECT from_ga_id, to_ga_id, count(*) AS moves, count(DISTINCT agent_id) AS agents,
    count(*) / sum(count(*)) OVER (PARTITION BY from_ga_id) AS move_share
FROM neighbours
WHERE same_visit AND from_ga_id <> to_ga_id
GROUP BY from_ga_id, to_ga_id

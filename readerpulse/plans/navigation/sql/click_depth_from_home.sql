WITH RECURSIVE moves AS MATERIALIZED ${page_transitions},
levels (depth, frontier, seen) AS (
    SELECT 0, list(DISTINCT ga_id), list(DISTINCT ga_id)
    FROM page_catalog
    WHERE page_type = 'Home' AND ga_id IS NOT NULL
    UNION ALL
    SELECT depth + 1, found, seen || found
    FROM levels, (
        SELECT list(DISTINCT to_ga_id) AS found
        FROM moves
        WHERE from_ga_id IN (SELECT unnest(frontier) FROM levels)
            AND to_ga_id NOT IN (SELECT unnest(seen) FROM levels)
    )
    WHERE found IS NOT NULL
)
SELECT ga_id, depth
FROM (SELECT DISTINCT ga_id FROM ${located_events})
LEFT JOIN (SELECT unnest(frontier) AS ga_id, depth FROM levels) USING (ga_id)

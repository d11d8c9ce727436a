WITH RECURSIVE links AS (
    SELECT user_id, agent_id
    FROM pageviews
    JOIN page_events USING (pageview_id)
    WHERE user_id IS NOT NULL AND agent_id IS NOT NULL
    GROUP BY user_id, agent_id
    QUALIFY count(*) OVER (PARTITION BY agent_id) <= 50
),
neighbours AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM links a JOIN links b USING (agent_id)
),
connected (user_id, other) AS (
    SELECT user_id, user_id FROM pageviews WHERE user_id IS NOT NULL
    UNION
    SELECT c.user_id, n.other FROM connected c JOIN neighbours n ON n.user_id = c.other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_users FROM connected GROUP BY user_id

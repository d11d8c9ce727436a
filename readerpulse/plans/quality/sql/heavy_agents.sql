WITH agents AS (
    SELECT date_trunc('week', date)::DATE + 6 AS week_end, agent_id,
        count(DISTINCT pageview_id) AS num_pv
    FROM ${site_events}
    WHERE agent_id IS NOT NULL AND pageview_id IS NOT NULL
    GROUP BY ALL
),
weeks AS (
    SELECT week_end, quantile_cont(num_pv::DOUBLE, [0.25, 0.75]) AS q, sum(num_pv) AS week_pv
    FROM agents
    GROUP BY week_end
)
SELECT agents.*, q[2] + 1.5 * (q[2] - q[1]) AS upper_fence, num_pv / week_pv AS traffic_share
FROM agents
JOIN weeks USING (week_end)
WHERE num_pv > upper_fence

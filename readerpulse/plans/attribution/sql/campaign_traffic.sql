WITH tagged AS (
    SELECT *, split_part(url.raw, '#', 1) AS link,
        [
            piece[len('utm_campaign=') + 1:]
            FOR piece IN string_split(link[strpos(link, '?') + 1:], '&')
            IF starts_with(piece, 'utm_campaign=')
        ][1] AS campaign
    FROM ${site_events_once}
)
SELECT date_trunc('month', date)::DATE AS month_start, campaign,
    count(DISTINCT pageview_id) AS num_pv, count(DISTINCT agent_id) AS agents,
    sum(clicks)::BIGINT AS num_pclicks
FROM tagged
WHERE contains(link, '?') AND campaign <> ''
GROUP BY ALL

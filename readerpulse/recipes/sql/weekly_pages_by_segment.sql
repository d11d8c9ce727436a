SELECT date_trunc('week', date)::DATE + 6 AS week_end, contents.label AS content_type_1,
    channels.label AS session_channel_1, count(DISTINCT ga_id) AS pages
FROM page_ctr,
    unnest([page_ctr.content_type_1, 'All Content']) contents (label),
    unnest([page_ctr.session_channel_1, 'All Channels']) channels (label)
WHERE contents.label IS NOT NULL AND channels.label IS NOT NULL
GROUP BY ALL

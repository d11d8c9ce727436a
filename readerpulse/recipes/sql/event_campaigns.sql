SELECT event_id,
    coalesce(
        if(url.raw LIKE '%daily-brief%', 'Daily Brief', NULL),
        if(url.raw LIKE '%edit_promo_%', 'Promo Emails', NULL),
        'No Campaign'
    ) AS campaign_channel
FROM page_events

-- The events of the site's own apps, copies included, each with its date and product clicks.
SELECT *, _pt::DATE AS date,
    coalesce(len([i FOR i IN interactions IF i.module.element.name LIKE '%outbound_product%']), 0)
        AS clicks
FROM page_events
WHERE source_app LIKE '%guide%'

SELECT date_trunc('month', date)::DATE AS month_start, (entry).module.name AS module_name,
    (entry).module.element.name AS element_name, count(*) AS interaction_count,
    count(DISTINCT pageview_id) AS num_pv,
    coalesce(element_name LIKE '%outbound_product%', false) AS is_product_click
FROM (SELECT date, pageview_id, unnest(interactions) AS entry FROM ${site_events_once})
GROUP BY month_start, module_name, element_name

WITH traffic AS (
    SELECT *, EXISTS (FROM page_catalog c WHERE c.ga_id = t.ga_id) AS listed,
        (SELECT count(DISTINCT page_type) FROM page_catalog c WHERE c.ga_id = t.ga_id) AS types
    FROM page_ctr t
    WHERE date IS NOT NULL
)
SELECT date_trunc('month', date)::DATE AS month_start,
    CASE
        WHEN ga_id IS NULL THEN 'no_id'
        WHEN NOT listed THEN 'unlisted'
        WHEN types = 0 THEN 'untyped'
        WHEN types > 1 THEN 'ambiguous'
        ELSE 'typed'
    END AS status,
    count(DISTINCT ga_id) AS page_count, sum(coalesce(num_pv, 0))::BIGINT AS num_pv
FROM traffic
GROUP BY ALL

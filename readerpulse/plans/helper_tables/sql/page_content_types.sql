WITH pages AS (
    SELECT ga_id, cms_id, count(DISTINCT content_type_3) AS leaf_count,
        min(content_type_3) AS content_type_3
    FROM ${content_leaves}
    WHERE ga_id IS NOT NULL
    GROUP BY ga_id, cms_id
)
SELECT pages.*, coalesce(content_group, 'Other') AS content_type_2,
    coalesce(content_family, 'Other') AS content_type_1
FROM pages
LEFT JOIN ${content_parents} USING (content_type_3)

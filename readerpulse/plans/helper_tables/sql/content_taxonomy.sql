SELECT DISTINCT cms_id, content_type_3, coalesce(content_group, 'Other') AS content_type_2,
    coalesce(content_family, 'Other') AS content_type_1
FROM ${content_leaves}
LEFT JOIN ${content_parents} USING (content_type_3)
ORDER BY content_type_1, content_type_2

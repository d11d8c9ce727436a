SELECT leaves.*, coalesce(content_group, 'Other') AS content_type_2,
    coalesce(content_family, 'Other') AS content_type_1
FROM ${content_leaves} leaves
LEFT JOIN ${content_parents} USING (content_type_3)

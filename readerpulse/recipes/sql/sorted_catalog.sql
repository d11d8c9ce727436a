SELECT * FROM page_catalog ORDER BY page_type NULLS FIRST, ga_id NULLS FIRST

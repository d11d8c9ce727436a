-- Every catalog row with its id prefix and leaf content type.
SELECT ga_id, page_type, nullif(regexp_extract(ga_id, '[A-Za-z]+'), '') AS cms_id,
    CASE cms_id WHEN 'CL' THEN 'Collective' WHEN 'PO' THEN 'Blog' ELSE page_type END
        AS content_type_3
FROM page_catalog

SELECT ga_id, cms_id FROM ${content_leaves}

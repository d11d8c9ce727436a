SELECT * FROM ${content_leaves}

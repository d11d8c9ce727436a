SELECT * FROM ${lifetime_page_ctr}

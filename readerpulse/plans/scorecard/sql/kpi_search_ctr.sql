WITH searched AS (
    SELECT * FROM page_ctr WHERE session_channel_1 = 'Search' AND content_type_1 = 'Review'
)
SELECT year, month, total_ctr AS search_review_ctr, ytd_total_ctr AS ytd_search_review_ctr
FROM (WITH page_ctr AS (SELECT * FROM searched) SELECT * FROM ${kpi_total_ctr})

SELECT ga_id, sum(num_pclicks) / nullif(sum(num_pv), 0) AS ctr FROM page_ctr GROUP BY ga_id

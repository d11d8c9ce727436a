SELECT *, num_pclicks - num_pv / 4 AS surplus_clicks,
    num_pclicks / nullif(num_pv / 4, 0) - 1 AS relative_surplus
FROM page_ctr

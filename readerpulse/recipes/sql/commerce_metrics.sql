SELECT *
FROM ${kpi_search_ctr}
NATURAL LEFT JOIN ${kpi_total_ctr}
NATURAL LEFT JOIN ${kpi_affiliate_epc}

WITH plans AS (
    SELECT year, month, metric_type, avg(COLUMNS(* EXCLUDE (year, month, metric_type)))
    FROM forecast
    WHERE year IS NOT NULL AND month IS NOT NULL AND metric_type IS NOT NULL
    GROUP BY ALL
),
planned AS (
    FROM plans UNPIVOT INCLUDE NULLS (
        planned FOR metric IN (COLUMNS(* EXCLUDE (year, month, metric_type)))
    )
),
blocks AS (
    SELECT year, month, COLUMNS(* EXCLUDE (year, month))::DOUBLE
    FROM (
        FROM ${kpi_search_ctr}
        UNION ALL BY NAME FROM ${kpi_monthly_wau}
        UNION ALL BY NAME FROM ${kpi_logged_in_users}
        UNION ALL BY NAME FROM ${kpi_affiliate_epc}
        UNION ALL BY NAME FROM ${kpi_net_adds}
        UNION ALL BY NAME FROM ${kpi_engagement}
        UNION ALL BY NAME FROM ${kpi_total_ctr}
    )
),
actuals AS (FROM blocks UNPIVOT (actual FOR metric IN (COLUMNS(* EXCLUDE (year, month)))))
SELECT year, month, metric_type, metric, planned, actual, actual - planned AS difference,
    actual / nullif(planned, 0) AS attainment
FROM planned
LEFT JOIN actuals USING (year, month, metric)

-- The gaps and the size of the scorecard for the one `run_date` in `run`.
WITH period AS (
    SELECT (date_trunc('month', run_date) - INTERVAL 1 MONTH)::DATE AS first_day,
        date_trunc('month', run_date)::DATE - 1 AS last_day, year(run_date) AS report_year
    FROM run
),
filled AS (
    SELECT count(search_review_ctr) + count(wau) + count(logged_in_users) + count(aff_revenue)
        + count(epc) + count(net_adds) + count(readers) + count(pv) + count(sessions)
        + count(sessions_per_reader) + count(pages_per_session) + count(pclicks)
        + count(total_ctr) AS metrics
    FROM ${monthly_metrics}
    WHERE year = (SELECT report_year FROM period)
)
SELECT (FROM run) AS run_date, (13 - (FROM filled))::INTEGER AS missing_metrics,
    count(*) AS row_count, sum(pv)::BIGINT AS pv
FROM ${scorecard}

WITH audits AS MATERIALIZED (
    (WITH run (run_date) AS (VALUES (DATE '2021-04-05')) FROM ${scorecard_audit})
    UNION ALL
    (WITH run (run_date) AS (VALUES (DATE '2021-05-03')) FROM ${scorecard_audit})
    UNION ALL
    (WITH run (run_date) AS (VALUES (DATE '2021-06-07')) FROM ${scorecard_audit})
    UNION ALL
    (WITH run (run_date) AS (VALUES (DATE '2021-07-05')) FROM ${scorecard_audit})
    UNION ALL
    (WITH run (run_date) AS (VALUES (DATE '2021-08-02')) FROM ${scorecard_audit})
    UNION ALL
    (WITH run (run_date) AS (VALUES (DATE '2021-09-06')) FROM ${scorecard_audit})
)
SELECT a.run_date, if(a.missing_metrics = 0, 'published', 'held') AS status, a.missing_metrics,
    live.run_date AS live_run_date, live.row_count AS live_rows, live.pv AS live_pv
FROM audits a
LEFT JOIN audits live ON live.missing_metrics = 0 AND live.run_date <= a.run_date
QUALIFY row_number() OVER (PARTITION BY a.run_date ORDER BY live.run_date DESC) = 1

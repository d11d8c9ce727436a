-- All monthly and year-to-date metrics over the facts dated within the one row of `period`.
WITH days AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE FROM period
),
page_ctr AS (SELECT * FROM main.page_ctr WHERE date IN (FROM days)),
pageviews AS (SELECT * FROM main.pageviews WHERE date IN (FROM days)),
reader_activity AS (SELECT * FROM main.reader_activity WHERE date IN (FROM days)),
page_earnings AS (SELECT * FROM main.page_earnings WHERE date IN (FROM days)),
subscriber_snapshots AS (SELECT * FROM main.subscriber_snapshots WHERE snapshot_date IN (FROM days))
SELECT * REPLACE (readers::DOUBLE AS readers)
FROM ${kpi_search_ctr}
NATURAL LEFT JOIN ${kpi_monthly_wau}
NATURAL LEFT JOIN ${kpi_logged_in_users}
NATURAL LEFT JOIN ${kpi_affiliate_epc}
NATURAL LEFT JOIN ${kpi_net_adds}
NATURAL LEFT JOIN ${kpi_engagement}
NATURAL LEFT JOIN ${kpi_total_ctr}

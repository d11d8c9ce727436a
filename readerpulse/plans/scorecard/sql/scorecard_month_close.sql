SELECT make_date(year, month, 1) AS month_year, search_review_ctr, wau, logged_in_users,
    aff_revenue, epc, net_adds, readers, pv, sessions, sessions_per_reader, pages_per_session,
    pclicks, total_ctr
FROM (
    (WITH period (first_day, last_day) AS (VALUES (DATE '2022-10-01', DATE '2022-10-31'))
        SELECT * FROM ${monthly_metrics})
    UNION ALL
    (WITH period (first_day, last_day) AS (VALUES (DATE '2022-11-01', DATE '2022-11-30'))
        SELECT * FROM ${monthly_metrics})
    UNION ALL
    (WITH period (first_day, last_day) AS (VALUES (DATE '2022-12-01', DATE '2022-12-31'))
        SELECT * FROM ${monthly_metrics})
)

WITH levels AS (
    SELECT snapshot_date AS date, sum(subscriber_accounts) AS level
    FROM subscriber_snapshots
    WHERE financial_entitlement = 'Guide'
        AND subscriber_type IN ('Guide_Only', 'Digital_Multi-product')
    GROUP BY ALL
),
facts (metric, day, member, amount) AS (
    SELECT 'readers', date, user_id, NULL::DECIMAL(38, 2) FROM pageviews
    UNION ALL SELECT 'pv', date, pageview_id, NULL FROM pageviews
    UNION ALL SELECT 'sessions', date, user_id || session_index::VARCHAR, NULL FROM pageviews
    UNION ALL SELECT 'pclicks', date, NULL, num_pclicks FROM page_ctr
    UNION ALL SELECT 'aff_revenue', date, NULL, affiliate_earnings FROM page_earnings
    UNION ALL SELECT 'net_adds', date, NULL, level::BIGINT FROM levels
),
days AS (
    SELECT metric, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date
    FROM facts
    GROUP BY metric
),
paced AS (
    SELECT date, d.metric,
        CASE
            WHEN count(day) = 0 THEN NULL
            WHEN d.metric = 'net_adds' THEN arg_max_null(amount, day) - arg_min_null(amount, day)
            WHEN d.metric IN ('pclicks', 'aff_revenue') THEN sum(amount)
            ELSE count(DISTINCT member)
        END::DOUBLE AS mtd_value
    FROM days d
    LEFT JOIN facts f ON f.metric = d.metric AND last_day(day) = last_day(date) AND day <= date
    GROUP BY date, d.metric
),
budgets AS (
    UNPIVOT (
        SELECT year, month, avg(COLUMNS('^(readers|pv|sessions|pclicks|aff_revenue|net_adds)$$'))
        FROM forecast
        WHERE metric_type = 'budget'
        GROUP BY ALL
    ) ON COLUMNS(* EXCLUDE (year, month)) INTO NAME metric VALUE budget
)
SELECT p.*, earlier.mtd_value AS prior_year_mtd, budget,
    p.mtd_value / nullif(budget, 0) AS attainment
FROM paced p
LEFT JOIN paced earlier ON earlier.metric = p.metric AND earlier.date = p.date - INTERVAL 1 YEAR
LEFT JOIN budgets b ON b.metric = p.metric AND b.year = year(p.date) AND b.month = month(p.date)

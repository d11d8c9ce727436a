WITH dated (table_name, date) AS (
    SELECT 'page_events', _pt::DATE FROM page_events
    UNION ALL SELECT 'pageviews', date FROM pageviews
    UNION ALL SELECT 'user_types', date FROM user_types
    UNION ALL SELECT 'entitlements', ingest_time::DATE FROM entitlements
    UNION ALL SELECT 'reader_activity', date FROM reader_activity
    UNION ALL SELECT 'page_ctr', date FROM page_ctr
    UNION ALL SELECT 'page_earnings', date FROM page_earnings
    UNION ALL SELECT 'subscriber_snapshots', snapshot_date FROM subscriber_snapshots
),
calendar AS (
    SELECT table_name,
        unnest(generate_series(min(date), (SELECT max(date) FROM dated), INTERVAL 1 DAY))::DATE AS day
    FROM dated
    GROUP BY table_name
),
days AS (
    SELECT c.table_name, c.day AS date, count(d.date) AS row_count
    FROM calendar c
    LEFT JOIN dated d ON d.table_name = c.table_name AND d.date = c.day
    GROUP BY ALL
)
SELECT d.*, median(past.row_count::DOUBLE) AS usual_rows,
    coalesce(d.row_count < least(usual_rows / 2, usual_rows - 5 * sqrt(usual_rows)), false)
        AS is_short
FROM days d
LEFT JOIN days past ON past.table_name = d.table_name
    AND d.date - past.date IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY d.table_name, d.date, d.row_count

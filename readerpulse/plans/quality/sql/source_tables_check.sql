WITH versions (table_name, key, copies) AS (
    SELECT 'page_events', [pageview_id], n
    FROM (SELECT *, count(*) AS n FROM page_events GROUP BY ALL)
    UNION ALL SELECT 'pageviews', [pageview_id], n
    FROM (SELECT *, count(*) AS n FROM pageviews GROUP BY ALL)
    UNION ALL SELECT 'user_types', [pageview_id], n
    FROM (SELECT *, count(*) AS n FROM user_types GROUP BY ALL)
    UNION ALL SELECT 'entitlements', [pageview_id, subscription_id::VARCHAR], n
    FROM (SELECT *, count(*) AS n FROM entitlements GROUP BY ALL)
    UNION ALL SELECT 'reader_activity', [user_id, date::VARCHAR], n
    FROM (SELECT *, count(*) AS n FROM reader_activity GROUP BY ALL)
    UNION ALL SELECT 'page_catalog', [ga_id], n
    FROM (SELECT *, count(*) AS n FROM page_catalog GROUP BY ALL)
    UNION ALL SELECT 'page_ctr', [ga_id, date::VARCHAR, session_channel_1], n
    FROM (SELECT *, count(*) AS n FROM page_ctr GROUP BY ALL)
    UNION ALL SELECT 'page_earnings', [ga_id, date::VARCHAR], n
    FROM (SELECT *, count(*) AS n FROM page_earnings GROUP BY ALL)
    UNION ALL SELECT 'subscriber_snapshots',
        [snapshot_date::VARCHAR, financial_entitlement, subscriber_type, market], n
    FROM (SELECT *, count(*) AS n FROM subscriber_snapshots GROUP BY ALL)
    UNION ALL SELECT 'fiscal_calendar', [calendar_date::VARCHAR], n
    FROM (SELECT *, count(*) AS n FROM fiscal_calendar GROUP BY ALL)
    UNION ALL SELECT 'forecast', [year::VARCHAR, month::VARCHAR, metric_type], n
    FROM (SELECT *, count(*) AS n FROM forecast GROUP BY ALL)
),
keyed AS (
    SELECT table_name, list_count(key) = len(key) AS complete, sum(copies) AS row_count,
        count(*) AS versions
    FROM versions
    GROUP BY table_name, key
)
SELECT table_name,
    coalesce(sum(row_count), 0)::BIGINT AS row_count,
    coalesce(sum(row_count) FILTER (NOT complete), 0)::BIGINT AS null_key_rows,
    coalesce(sum(row_count - versions), 0)::BIGINT AS repeated_rows,
    count(*) FILTER (complete AND versions > 1) AS conflicting_keys
FROM unnest([
    'page_events', 'pageviews', 'user_types', 'entitlements', 'reader_activity', 'page_catalog',
    'page_ctr', 'page_earnings', 'subscriber_snapshots', 'fiscal_calendar', 'forecast'
]) inputs (table_name)
LEFT JOIN keyed USING (table_name)
GROUP BY table_name

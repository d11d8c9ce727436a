WITH labels (table_name, column_name, label, day) AS (
    SELECT 'pageviews', 'session_channel_2', session_channel_2, date FROM pageviews
    UNION ALL SELECT 'pageviews', 'session_channel_3', session_channel_3, date FROM pageviews
    UNION ALL SELECT 'user_types', 'user_type_2', user_type_2, date FROM user_types
    UNION ALL SELECT 'entitlements', 'financial_entitlements_category',
        financial_entitlements_category, ingest_time::DATE FROM entitlements
    UNION ALL SELECT 'entitlements', 'financial_entitlement_group',
        financial_entitlement_group, ingest_time::DATE FROM entitlements
    UNION ALL SELECT 'reader_activity', 'reader_type', reader_type, date FROM reader_activity
    UNION ALL SELECT 'page_catalog', 'page_type', page_type, NULL FROM page_catalog
    UNION ALL SELECT 'page_ctr', 'session_channel_1', session_channel_1, date FROM page_ctr
    UNION ALL SELECT 'page_ctr', 'content_type_1', content_type_1, date FROM page_ctr
    UNION ALL SELECT 'subscriber_snapshots', 'financial_entitlement',
        financial_entitlement, snapshot_date FROM subscriber_snapshots
    UNION ALL SELECT 'subscriber_snapshots', 'subscriber_type',
        subscriber_type, snapshot_date FROM subscriber_snapshots
)
SELECT table_name, column_name, label, count(*) AS row_count, min(day) AS first_date,
    max(day) AS last_date,
    first_value(label) OVER (
        PARTITION BY table_name, column_name, lower(trim(label, E' \t\r\n'))
        ORDER BY count(*) DESC, label DESC
    ) AS usual_label
FROM labels
WHERE label IS NOT NULL
GROUP BY table_name, column_name, label
QUALIFY label <> usual_label

SELECT job, DATE '2022-12-26' AS run_date, 'done' AS status, stored_rows
FROM (
    SELECT 'content_taxonomy', count(*) FROM ${content_taxonomy}
    UNION ALL SELECT 'channel_attribution', count(*) FROM ${channel_attribution}
    UNION ALL SELECT 'weekly_active_users_report', count(*) FROM ${weekly_active_users_exact}
    UNION ALL SELECT 'subscriber_wau_report', count(*) FROM ${subscriber_wau_exact}
    UNION ALL SELECT 'subscriber_trend_bands', count(*) FROM ${subscriber_trend_bands}
    UNION ALL SELECT 'monthly_scorecard', count(*) FROM ${monthly_scorecard}
) jobs (job, stored_rows)

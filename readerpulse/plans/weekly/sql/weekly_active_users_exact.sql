WITH views AS (
    SELECT DATE '2022-12-26' AS run_date, date_trunc('week', p.date)::DATE + 6 AS week_end,
        t.user_id, t.user_type_2 AS user_type, p.session_channel_2
    FROM user_types t
    LEFT JOIN pageviews p ON p.pageview_id = t.pageview_id
    WHERE run_date - t.date BETWEEN 1 AND 91
)
SELECT * EXCLUDE (run_date) FROM ${weekly_history}

SELECT *, row_number() OVER in_order - 12 AS row_start, row_number() OVER in_order AS row_end
FROM ${weekly_channel_users}
WINDOW in_order AS (PARTITION BY session_channel_2 ORDER BY week_end)

-- The subscriber history that each run_date of a table `runs` publishes.
WITH views AS (
    SELECT run_date, week_end, user_id, tier AS user_type, session_channel_2
    FROM ${subscriber_views} v
    JOIN runs ON run_date - v.date BETWEEN 1 AND 91 AND run_date - v.ingested_on BETWEEN 1 AND 91
)
SELECT * EXCLUDE (run_date) FROM ${weekly_history} WHERE week_end = run_date - 1

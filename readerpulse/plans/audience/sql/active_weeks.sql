-- The weeks in which each user was active.
SELECT DISTINCT user_id, date_trunc('week', date)::DATE + 6 AS week_end
FROM pageviews
WHERE user_id IS NOT NULL AND date IS NOT NULL

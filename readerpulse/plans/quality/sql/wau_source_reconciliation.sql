WITH viewed AS (
    SELECT DISTINCT date_trunc('week', date)::DATE + 6 AS week_end, user_id, true AS in_views
    FROM pageviews
),
active AS (
    SELECT DISTINCT date_trunc('week', date)::DATE + 6 AS week_end, user_id, true AS in_activity
    FROM reader_activity
)
SELECT week_end, count(in_views) AS pageview_users, count(in_activity) AS activity_users,
    count(*) - activity_users AS only_pageviews, count(*) - pageview_users AS only_activity,
    (activity_users - pageview_users) / nullif(pageview_users, 0) AS relative_difference,
    1000 * abs(activity_users - pageview_users) < pageview_users AS agrees
FROM viewed
FULL JOIN active USING (week_end, user_id)
WHERE week_end IS NOT NULL AND user_id IS NOT NULL
GROUP BY week_end

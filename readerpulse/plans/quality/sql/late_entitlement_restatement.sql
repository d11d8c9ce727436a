SELECT week_end,
    count(DISTINCT user_id) FILTER (ingested_on <= week_end) AS published_users,
    count(DISTINCT user_id) FILTER (ingested_on <= week_end + 7) AS users_after_week,
    count(DISTINCT user_id) AS final_users,
    (final_users - published_users) / final_users AS missed_share
FROM ${subscriber_views}
WHERE user_id IS NOT NULL
GROUP BY week_end

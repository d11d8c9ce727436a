SELECT week_end, tier, count(DISTINCT user_id) AS subscribers, count(DISTINCT pageview_id) AS num_pv
FROM ${subscriber_views}
GROUP BY week_end, tier

-- The readers to be clustered, with their share of pageviews in each main channel.
SELECT user_id,
    count(*) FILTER (channel = 'Organic Search') / count(*) AS organic_share,
    count(*) FILTER (channel = 'Paid Search') / count(*) AS paid_share,
    count(*) FILTER (channel = 'Direct') / count(*) AS direct_share,
    count(*) FILTER (channel = 'Referral') / count(*) AS referral_share,
    count(*) FILTER (channel = 'Email') / count(*) AS email_share,
    count(*) FILTER (channel = 'Social') / count(*) AS social_share
FROM (SELECT DISTINCT user_id, pageview_id, session_channel_2 AS channel FROM pageviews)
WHERE user_id IS NOT NULL AND pageview_id IS NOT NULL
    AND channel IN ('Organic Search', 'Paid Search', 'Direct', 'Referral', 'Email', 'Social')
GROUP BY user_id

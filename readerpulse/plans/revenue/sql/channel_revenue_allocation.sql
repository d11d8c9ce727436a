WITH earned AS (
    SELECT ga_id, date_trunc('month', date)::DATE AS month_start,
        sum(affiliate_earnings)::DOUBLE AS amount
    FROM page_earnings
    WHERE date IS NOT NULL AND affiliate_earnings IS NOT NULL
    GROUP BY ALL
),
shares AS (
    SELECT ga_id, date_trunc('month', date)::DATE AS month_start, session_channel_1,
        sum(num_pclicks) / sum(sum(num_pclicks)) OVER (PARTITION BY ga_id, month_start) AS share
    FROM page_ctr
    WHERE session_channel_1 IS NOT NULL AND num_pclicks > 0
    GROUP BY ga_id, month_start, session_channel_1
)
SELECT month_start, coalesce(session_channel_1, 'Unallocated') AS channel,
    sum(amount * coalesce(share, 1)) AS aff_revenue, count(DISTINCT ga_id) AS page_count
FROM earned
LEFT JOIN shares USING (ga_id, month_start)
GROUP BY ALL

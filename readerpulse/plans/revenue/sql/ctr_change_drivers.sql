WITH segments AS (
    SELECT date_trunc('month', date)::DATE AS month_start, session_channel_1, content_type_1,
        sum(num_pv) / sum(sum(num_pv)) OVER (PARTITION BY month_start) AS share,
        sum(coalesce(num_pclicks, 0)) / sum(num_pv) AS rate
    FROM page_ctr
    WHERE date IS NOT NULL AND num_pv > 0
    GROUP BY month_start, session_channel_1, content_type_1
),
carried AS (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM segments),
compared AS (
    SELECT coalesce(s.month_start, c.month_start) AS month_start,
        coalesce(s.session_channel_1, c.session_channel_1) AS session_channel_1,
        coalesce(s.content_type_1, c.content_type_1) AS content_type_1,
        coalesce(s.share, 0) AS pv_share, coalesce(s.rate, 0) AS ctr,
        (pv_share - coalesce(c.share, 0)) * coalesce(c.rate, 0) AS mix_effect,
        (ctr - coalesce(c.rate, 0)) * pv_share AS rate_effect
    FROM segments s
    FULL JOIN carried c ON c.month_start = s.month_start
        AND c.session_channel_1 IS NOT DISTINCT FROM s.session_channel_1
        AND c.content_type_1 IS NOT DISTINCT FROM s.content_type_1
)
SELECT *
FROM compared
WHERE month_start IN (SELECT month_start FROM segments INTERSECT SELECT month_start FROM carried)

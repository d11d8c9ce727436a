WITH days AS (
    SELECT date, session_channel_2, count(DISTINCT pageview_id) AS num_pv,
        count(DISTINCT user_id) AS readers
    FROM pageviews
    WHERE pageview_id IS NOT NULL
    GROUP BY ALL
)
SELECT d.*,
    sum(if(d.date - past.date IN (7, 14, 21, 28), past.num_pv, 0)) / 4 AS baseline_pv,
    sum(if(d.date - past.date IN (7, 14, 21, 28), past.readers, 0)) / 4 AS baseline_readers,
    d.num_pv / nullif(baseline_pv, 0) - 1 AS pv_lift,
    sum(if(d.date - past.date = 364, past.num_pv, 0))::BIGINT AS prior_year_pv
FROM days d
JOIN days past ON past.session_channel_2 = d.session_channel_2
WHERE d.date BETWEEN DATE '2022-11-24' AND DATE '2022-11-28'
GROUP BY d.date, d.session_channel_2, d.num_pv, d.readers

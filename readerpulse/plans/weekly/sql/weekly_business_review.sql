WITH wide AS (
    SELECT date_trunc('week', date)::DATE + 6 AS week_end, count(DISTINCT user_id) AS readers,
        count(DISTINCT pageview_id) AS pv,
        count(DISTINCT user_id || session_index::VARCHAR) AS sessions,
        sessions / nullif(readers, 0) AS sessions_per_reader,
        pv / nullif(sessions, 0) AS pages_per_session,
        min(min(date)) OVER () AS first_day, max(max(date)) OVER () AS last_day
    FROM pageviews
    GROUP BY week_end
    UNION ALL BY NAME
    SELECT date_trunc('week', date)::DATE + 6 AS week_end,
        count(DISTINCT user_id) FILTER (reader_type <> 'anon') AS logged_in_users,
        min(min(date)) OVER () AS first_day, max(max(date)) OVER () AS last_day
    FROM reader_activity
    GROUP BY week_end
    UNION ALL BY NAME
    SELECT date_trunc('week', date)::DATE + 6 AS week_end, sum(num_pclicks) AS pclicks,
        sum(num_pclicks) / nullif(sum(num_pv), 0) AS total_ctr,
        sum(num_pclicks) FILTER (session_channel_1 = 'Search' AND content_type_1 = 'Review') / nullif(
            sum(num_pv) FILTER (session_channel_1 = 'Search' AND content_type_1 = 'Review'), 0
        ) AS search_review_ctr,
        min(min(date)) OVER () AS first_day, max(max(date)) OVER () AS last_day
    FROM page_ctr
    GROUP BY week_end
    UNION ALL BY NAME
    SELECT date_trunc('week', date)::DATE + 6 AS week_end, sum(affiliate_earnings) AS aff_revenue,
        sum(affiliate_earnings)::DOUBLE / nullif(sum(product_clicks), 0) AS epc,
        min(min(date)) OVER () AS first_day, max(max(date)) OVER () AS last_day
    FROM page_earnings
    GROUP BY week_end
),
weeks AS (
    SELECT week_end, metric, value, is_partial
    FROM (
        SELECT week_end, first_day > week_end - 6 OR last_day < week_end AS is_partial,
            COLUMNS(* EXCLUDE (week_end, first_day, last_day))::DOUBLE
        FROM wide
    )
    UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE (week_end, is_partial))))
),
compared AS (
    SELECT w.*,
        max(past.value) FILTER (w.week_end - past.week_end = 7) AS prior_week,
        max(past.value) FILTER (w.week_end - past.week_end = 364) AS prior_year,
        quantile_cont(past.value, [0.25, 0.75])
            FILTER (w.week_end - past.week_end <= 84 AND NOT past.is_partial) AS q
    FROM weeks w
    JOIN weeks past ON past.metric = w.metric AND past.week_end <= w.week_end
    GROUP BY ALL
)
SELECT * EXCLUDE (q), q[1] AS past_90_floor, q[2] AS past_90_ceiling,
    CASE
        WHEN is_partial THEN NULL
        WHEN value >= q[2] + 1.5 * (q[2] - q[1]) THEN 'Outlier +'
        WHEN value <= q[1] - 1.5 * (q[2] - q[1]) THEN 'Outlier -'
        WHEN value BETWEEN q[1] AND q[2] THEN 'Normal'
        ELSE if(value > q[2], 'Above Ceiling', 'Below Floor')
    END AS movement
FROM compared

SELECT grain, date_trunc(grain, date)::DATE AS period_start, channel,
    count(DISTINCT user_id) AS readers
FROM ${channel_readers}, unnest(['week', 'month', 'year']) grains (grain)
GROUP BY ALL

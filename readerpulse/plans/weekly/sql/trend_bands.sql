-- The trend bands that each run_date of a table `runs` publishes.
SELECT *,
    past_90_ceiling - past_90_floor AS iqr,
    past_90_floor - 1.5 * iqr AS past_90_lower_outlier_range,
    past_90_ceiling + 1.5 * iqr AS past_90_upper_outlier_range,
    CASE
        WHEN sub_count - past_90_ceiling >= 1.5 * iqr THEN 'Outlier +'
        WHEN past_90_floor - sub_count >= 1.5 * iqr THEN 'Outlier -'
        WHEN sub_count BETWEEN past_90_floor AND past_90_ceiling THEN 'Normal'
        ELSE if(sub_count > past_90_ceiling, 'Above Ceiling', 'Below Floor')
    END AS past_90_movement
FROM (
    SELECT week_end, user_type, session_channel_2, sub_count, last_wk_sub_count,
        last_wk_percent_change, last_wk_change, past_90_week_end,
        quantile_cont(moving_sub_count::DOUBLE, 0.25) OVER history AS past_90_floor,
        quantile_cont(moving_sub_count::DOUBLE, 0.75) OVER history AS past_90_ceiling
    FROM ${subscriber_history}
    WHERE year(week_end) >= 2022
    WINDOW history AS (PARTITION BY week_end, user_type, session_channel_2)
)

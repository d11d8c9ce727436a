SELECT * EXCLUDE (iqr, lower_fence, upper_fence),
    CASE
        WHEN users >= upper_fence THEN 'Outlier +'
        WHEN users <= lower_fence THEN 'Outlier -'
        WHEN users BETWEEN floor_users AND ceiling_users THEN 'Normal'
        ELSE if(users > ceiling_users, 'Above Ceiling', 'Below Floor')
    END AS movement
FROM ${weekly_channel_fences}

SELECT *, ceiling_users - floor_users AS iqr, floor_users - 1.5 * iqr AS lower_fence,
    ceiling_users + 1.5 * iqr AS upper_fence
FROM ${weekly_channel_quartiles}

SELECT * FROM ${weekly_channel_users} WHERE DATE '2022-12-26' - week_end BETWEEN 1 AND 91

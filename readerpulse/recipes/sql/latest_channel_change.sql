SELECT * FROM ${weekly_channel_change} WHERE week_end = DATE '2022-12-25'

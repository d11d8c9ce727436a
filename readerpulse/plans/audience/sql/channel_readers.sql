-- Each reader's days, under the total of all channels and under their own channel.
SELECT user_id, date, channel
FROM pageviews, unnest(['All Channels', session_channel_2]) channels (channel)
WHERE user_id IS NOT NULL AND date IS NOT NULL AND channel IS NOT NULL

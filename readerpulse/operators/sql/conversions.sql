-- The day on which each user was first seen as a subscriber.
SELECT user_id, min(date) AS converted_on
FROM reader_activity
WHERE reader_type = 'subscriber' AND user_id IS NOT NULL AND date IS NOT NULL
GROUP BY user_id

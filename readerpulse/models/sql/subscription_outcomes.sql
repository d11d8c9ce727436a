-- The readers to be scored for subscribing, and whether they then did.
SELECT user_id, count(DISTINCT age) FILTER (age BETWEEN 0 AND 90) AS active_days,
    count(*) FILTER (reader_type = 'subscriber' AND age BETWEEN -91 AND -1) > 0 AS subscribed
FROM (SELECT *, DATE '2022-09-25' - date AS age FROM reader_activity)
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING active_days > 0 AND count(*) FILTER (reader_type = 'subscriber' AND age >= 0) = 0

-- The subscribers to be scored for lapsing, and whether they then did.
SELECT user_id, count(DISTINCT age) FILTER (age BETWEEN 0 AND 90) AS active_days,
    NOT bool_or(age BETWEEN -28 AND -1) AS lapsed
FROM (SELECT *, DATE '2022-11-27' - date AS age FROM reader_activity)
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING bool_or(reader_type = 'subscriber' AND age BETWEEN 0 AND 90)

SELECT *, DATE '2022-12-26' - date AS days_ago, days_ago = 1 AS was_yesterday,
    days_ago BETWEEN 1 AND 91 AS in_lookback
FROM reader_activity

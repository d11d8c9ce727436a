WITH months AS (
    SELECT date_trunc('month', date)::DATE AS month, list(DISTINCT user_id) AS readers
    FROM pageviews
    WHERE user_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT a.month AS earlier_month, b.month AS later_month,
    len(list_distinct(a.readers || b.readers)) AS either_readers,
    len(list_intersect(a.readers, b.readers)) AS both_readers
FROM months a
JOIN months b ON a.month < b.month

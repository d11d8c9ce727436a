WITH days AS (
    SELECT financial_entitlement, subscriber_type, snapshot_date,
        sum(subscriber_accounts)::BIGINT AS level
    FROM subscriber_snapshots
    WHERE COLUMNS(* EXCLUDE (market)) IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT financial_entitlement, subscriber_type,
        date_trunc('month', snapshot_date)::DATE AS month_start,
        first(level ORDER BY snapshot_date) AS opening_level,
        last(level ORDER BY snapshot_date) AS closing_level, count(*) AS days
    FROM days
    GROUP BY ALL
)
SELECT * EXCLUDE (days), closing_level - opening_level AS net_adds,
    opening_level - lag(closing_level) OVER (
        PARTITION BY financial_entitlement, subscriber_type ORDER BY month_start
    ) AS between_months,
    day(last_day(month_start)) - days AS missing_days
FROM months

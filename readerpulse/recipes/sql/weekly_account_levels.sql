WITH days AS (
    SELECT financial_entitlement, snapshot_date, sum(subscriber_accounts)::BIGINT AS level
    FROM subscriber_snapshots
    WHERE snapshot_date IS NOT NULL AND subscriber_accounts IS NOT NULL
    GROUP BY ALL
)
SELECT financial_entitlement, date_trunc('week', snapshot_date)::DATE + 6 AS week_end,
    first(level ORDER BY snapshot_date) AS opening, last(level ORDER BY snapshot_date) AS closing,
    closing - opening AS change
FROM days
GROUP BY financial_entitlement, week_end

WITH weeks AS (
    SELECT week_end, count(DISTINCT user_id) AS onsite_subscribers
    FROM ${subscriber_views}
    WHERE user_id IS NOT NULL
    GROUP BY week_end
),
levels AS (
    SELECT snapshot_date, sum(subscriber_accounts)::BIGINT AS entitled_accounts
    FROM subscriber_snapshots
    WHERE financial_entitlement = 'Guide' AND subscriber_accounts IS NOT NULL
    GROUP BY snapshot_date
)
SELECT *, onsite_subscribers / nullif(entitled_accounts, 0) AS onsite_share
FROM weeks
LEFT JOIN levels ON snapshot_date <= week_end
QUALIFY row_number() OVER (PARTITION BY week_end ORDER BY snapshot_date DESC) = 1

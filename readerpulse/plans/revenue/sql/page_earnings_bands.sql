WITH weeks AS (
    SELECT ga_id, date_trunc('week', date)::DATE + 6 AS week_end,
        (100 * sum(affiliate_earnings))::BIGINT AS earnings_cents
    FROM page_earnings
    WHERE ga_id IS NOT NULL AND date IS NOT NULL AND affiliate_earnings IS NOT NULL
    GROUP BY ALL
),
banded AS (
    SELECT w.*, count(*) AS history_weeks,
        quantile_cont(past.earnings_cents::DOUBLE, 0.25) AS floor_cents,
        quantile_cont(past.earnings_cents::DOUBLE, 0.75) AS ceiling_cents
    FROM weeks w
    JOIN weeks past ON past.ga_id = w.ga_id AND w.week_end - past.week_end BETWEEN 0 AND 84
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN earnings_cents >= 2.5 * ceiling_cents - 1.5 * floor_cents THEN 'Outlier +'
        WHEN earnings_cents <= 2.5 * floor_cents - 1.5 * ceiling_cents THEN 'Outlier -'
        WHEN earnings_cents BETWEEN floor_cents AND ceiling_cents THEN 'Normal'
        ELSE if(earnings_cents > ceiling_cents, 'Above Ceiling', 'Below Floor')
    END AS movement
FROM banded

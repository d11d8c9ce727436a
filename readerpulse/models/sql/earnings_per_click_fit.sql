-- Whole cents, and deviations multiplied by the number of observations, keep every sum exact.
WITH observed AS (
    SELECT (SELECT min(page_type) FROM page_catalog c WHERE c.ga_id = e.ga_id) AS page_type,
        product_clicks::HUGEINT AS x, (100 * affiliate_earnings)::HUGEINT AS y
    FROM page_earnings e
    WHERE affiliate_earnings IS NOT NULL AND product_clicks IS NOT NULL
),
centred AS (
    SELECT *, x * count(*) OVER alike - sum(x) OVER alike AS dx,
        y * count(*) OVER alike - sum(y) OVER alike AS dy
    FROM observed
    WINDOW alike AS (PARTITION BY page_type)
)
SELECT page_type, count(*) AS observations,
    sum(dx * dy) / nullif(sum(dx * dx), 0) / 100 AS slope,
    (sum(y) * sum(dx * dx) - sum(x) * sum(dx * dy)) / nullif(sum(dx * dx), 0) / count(*) / 100
        AS intercept,
    pow(sum(dx * dy), 2) / nullif(sum(dx * dx), 0) / nullif(sum(dy * dy), 0) AS r_squared
FROM centred
GROUP BY page_type

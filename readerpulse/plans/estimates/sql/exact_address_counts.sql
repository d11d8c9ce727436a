SELECT date_trunc('month', date)::DATE AS month_start,
    regexp_extract(url.raw, '^[^?#]*') AS address, count(*) AS address_rows,
    (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT AS month_rows
FROM ${site_events}
WHERE url.raw IS NOT NULL
GROUP BY month_start, address

SELECT as_of, state, left(period, 4)::INT AS year, count(*) AS months, avg(price) AS avg_price
FROM (
    SELECT *, unnest(['2026-07-02', '2026-08-01', '2026-09-01', '2026-10-01']::DATE[]) AS as_of
    FROM price_revision_history WHERE sectorid = 'ALL'
)
WHERE valid_from < as_of AND (valid_to IS NULL OR valid_to >= as_of)
GROUP BY ALL

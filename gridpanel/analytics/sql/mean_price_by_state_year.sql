SELECT state, year, avg(price) AS avg_price, count(*) AS months
FROM clean_prices WHERE sectorid = 'ALL' AND state IS NOT NULL AND year IS NOT NULL GROUP BY ALL

WITH fresh AS (SELECT * FROM clean_landed_prices WHERE state IS NOT NULL AND year = 2023)
SELECT state, period, year, sectorid, price, false AS backfilled FROM clean_prices ANTI JOIN fresh USING (state, year)
UNION ALL
SELECT state, period, year, sectorid, price, true FROM fresh

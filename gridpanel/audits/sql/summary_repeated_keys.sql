SELECT state, year, month, count(*) AS row_count, count(DISTINCT price) AS distinct_prices,
       min(price) AS lowest_price, max(price) AS highest_price
FROM clean_prices WHERE sectorid = 'ALL' GROUP BY ALL HAVING count(*) > 1

SELECT state, year, month, s IS NOT NULL AS has_sector_price, w IS NOT NULL AS has_weather,
       g IS NOT NULL AS has_generation
FROM (
    SELECT DISTINCT state, year, month, 1 AS s FROM clean_prices WHERE sectorid IN ('RES', 'COM', 'IND', 'TRA', 'OTH')
)
FULL JOIN (SELECT state, year, month, 1 AS w FROM weather_monthly) USING (state, year, month)
FULL JOIN (
    SELECT DISTINCT state, year, month, 1 AS g FROM clean_generation
    WHERE sectorid = '99' AND fueltypeid IN ('NG', 'COL', 'NUC', 'SUN', 'WND', 'HYC')
) USING (state, year, month)
ANTI JOIN (SELECT * FROM clean_prices WHERE sectorid = 'ALL') USING (state, year, month)
WHERE state IS NOT NULL AND year IS NOT NULL

SELECT *
FROM (SELECT state, year, month, price, price_units FROM clean_prices WHERE sectorid = 'ALL')
LEFT JOIN (
    SELECT state, year, month,
           (sum(price) FILTER (sectorid = 'RES'))::DECIMAL(20,2) AS price_residential,
           (sum(price) FILTER (sectorid = 'COM'))::DECIMAL(20,2) AS price_commercial,
           (sum(price) FILTER (sectorid = 'IND'))::DECIMAL(20,2) AS price_industrial,
           (sum(price) FILTER (sectorid = 'TRA'))::DECIMAL(20,2) AS price_transportation,
           (sum(price) FILTER (sectorid = 'OTH'))::DECIMAL(20,2) AS price_other
    FROM clean_prices GROUP BY ALL
) USING (state, year, month)
LEFT JOIN weather_monthly USING (state, year, month)
LEFT JOIN (
    SELECT state, year, month,
           (sum(generation) FILTER (fueltypeid = 'NG'))::DECIMAL(25,3) AS generation_natural_gas,
           (sum(generation) FILTER (fueltypeid = 'COL'))::DECIMAL(25,3) AS generation_coal,
           (sum(generation) FILTER (fueltypeid = 'NUC'))::DECIMAL(25,3) AS generation_nuclear,
           (sum(generation) FILTER (fueltypeid = 'SUN'))::DECIMAL(25,3) AS generation_solar,
           (sum(generation) FILTER (fueltypeid = 'WND'))::DECIMAL(25,3) AS generation_wind,
           (sum(generation) FILTER (fueltypeid = 'HYC'))::DECIMAL(25,3) AS generation_hydro
    FROM clean_generation WHERE sectorid = '99' GROUP BY ALL
) USING (state, year, month)

WITH summary AS (SELECT * FROM state_month_summary), sectors (sector, avg_price, observations, num_states) AS (
    SELECT 'residential', avg(price_residential), count(price_residential),
        count(DISTINCT state) FILTER (price_residential IS NOT NULL) FROM summary
    UNION ALL SELECT 'commercial', avg(price_commercial), count(price_commercial),
        count(DISTINCT state) FILTER (price_commercial IS NOT NULL) FROM summary
    UNION ALL SELECT 'industrial', avg(price_industrial), count(price_industrial),
        count(DISTINCT state) FILTER (price_industrial IS NOT NULL) FROM summary
    UNION ALL SELECT 'transportation', avg(price_transportation), count(price_transportation),
        count(DISTINCT state) FILTER (price_transportation IS NOT NULL) FROM summary
    UNION ALL SELECT 'other', avg(price_other), count(price_other),
        count(DISTINCT state) FILTER (price_other IS NOT NULL) FROM summary
)
SELECT *, coalesce(max(num_states) OVER () >= 3 * min(num_states) FILTER (num_states > 0) OVER (), false) AS imbalanced
FROM sectors

SELECT stage, state, year, count(*) AS months, avg(price) AS avg_price, count(x) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation_coefficient
FROM (
    SELECT *, IF(price_residential IS NULL, NULL, avg_temp_f) AS x, IF(avg_temp_f IS NULL, NULL, price_residential) AS y
    FROM (
        SELECT 'before' AS stage, * FROM state_month_panel
        UNION ALL
        SELECT 'after', * FROM incremental_summary_refresh
    )
)
GROUP BY GROUPING SETS ((stage, state, year), (stage, year))

WITH points AS (
    SELECT unnest([year, NULL]) AS year, avg_temp_f AS t, price_residential AS p
    FROM state_month_panel WHERE avg_temp_f + price_residential IS NOT NULL
)
SELECT year, count(x) AS pairs,
       CASE WHEN min(x) FILTER (y IS NOT NULL) < max(x) FILTER (y IS NOT NULL)
             AND min(y) FILTER (x IS NOT NULL) < max(y) FILTER (x IS NOT NULL)
            THEN round(corr(x, y), 12) END AS rank_coefficient
FROM (
    SELECT year,
           rank() OVER (PARTITION BY year ORDER BY t) + (count(*) OVER (PARTITION BY year, t) - 1) / 2 AS x,
           rank() OVER (PARTITION BY year ORDER BY p) + (count(*) OVER (PARTITION BY year, p) - 1) / 2 AS y
    FROM points
    UNION ALL SELECT NULL, NULL, NULL
)
GROUP BY year

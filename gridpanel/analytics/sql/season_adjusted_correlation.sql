WITH panel AS (SELECT * FROM state_month_panel)
SELECT month, count(x + y) AS pairs,
       CASE WHEN min(x) FILTER (y IS NOT NULL) < max(x) FILTER (y IS NOT NULL)
             AND min(y) FILTER (x IS NOT NULL) < max(y) FILTER (x IS NOT NULL)
            THEN round(corr(x, y), 12) END AS correlation_coefficient
FROM (
    SELECT b.month, b.avg_temp_f - a.avg_temp_f AS x, b.price_residential - a.price_residential AS y
    FROM panel b LEFT JOIN panel a ON a.state = b.state AND a.month = b.month AND a.year = b.year - 1
)
GROUP BY month

WITH panel AS (SELECT state, price, year * 12 + month AS t FROM state_month_panel)
SELECT state, months, slope, median_slope
FROM (
    SELECT state, count(*) AS months, CASE WHEN count(*) > 1 THEN 12 * regr_slope(price, t) END AS slope
    FROM panel GROUP BY state
)
LEFT JOIN (
    SELECT state, median(12 * (b.price - a.price)::DOUBLE / (b.t - a.t)) AS median_slope
    FROM panel a JOIN panel b USING (state) WHERE a.t < b.t GROUP BY state
) USING (state)

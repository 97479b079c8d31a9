WITH panel AS (SELECT *, year * 12 + month AS t FROM state_month_panel)
SELECT state, fuel, lag_months, count(x + y) AS pairs,
       CASE WHEN min(x) FILTER (y IS NOT NULL) < max(x) FILTER (y IS NOT NULL)
             AND min(y) FILTER (x IS NOT NULL) < max(y) FILTER (x IS NOT NULL)
            THEN round(corr(x, y), 12) END AS correlation_coefficient
FROM (
    SELECT state, (g.t - w.t)::INT AS lag_months,
           unnest(['wind', 'hydro', 'solar', 'natural_gas']) AS fuel,
           unnest([g.generation_wind, g.generation_hydro, g.generation_solar, g.generation_natural_gas]) AS x,
           unnest([w.avg_wind_speed_mph, w.total_precipitation_inches, w.avg_temp_f, w.avg_temp_f]) AS y
    FROM panel g JOIN panel w USING (state) WHERE g.t - w.t BETWEEN 0 AND 3
)
GROUP BY ALL HAVING pairs >= 6

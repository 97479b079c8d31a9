SELECT state, year(date)::INT AS year, month(date)::INT AS month, max(day(last_day(date)))::INT AS calendar_days,
       count(*) AS days_reported,
       count(coalesce(mean, high + low)) AS days_with_temperature,
       count(high + low) FILTER (mean IS NULL) AS days_from_midpoint,
       count(*) - count(rain) AS precipitation_filled,
       count(*) - count(snow) AS snowfall_filled,
       count(*) - count(wind) AS wind_filled,
       (round(sum(wind) * 100 / count(wind)) / 100)::DECIMAL(10,2) AS measured_wind_mph
FROM measured_days WHERE date IS NOT NULL GROUP BY ALL

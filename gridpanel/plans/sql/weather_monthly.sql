SELECT state, year, month,
       (round(sum(temperature_max_f) * 100 / count(temperature_max_f)) / 100)::DECIMAL(10,2) AS avg_temp_max_f,
       (round(sum(temperature_min_f) * 100 / count(temperature_min_f)) / 100)::DECIMAL(10,2) AS avg_temp_min_f,
       (round(sum(temperature_avg_f) * 100 / count(temperature_avg_f)) / 100)::DECIMAL(10,2) AS avg_temp_f,
       max(temperature_max_f) AS highest_temp_f,
       min(temperature_min_f) AS lowest_temp_f,
       try_cast(sum(precipitation_inches) AS DECIMAL(10,2)) AS total_precipitation_inches,
       try_cast(sum(snowfall_inches) AS DECIMAL(10,2)) AS total_snowfall_inches,
       (round(sum(wind_speed_avg_mph) * 100 / count(wind_speed_avg_mph)) / 100)::DECIMAL(10,2) AS avg_wind_speed_mph,
       count(*) FILTER (precipitation_inches > 0) AS days_with_precipitation,
       count(*) FILTER (snowfall_inches > 0) AS days_with_snow,
       max(ingested_at) AS ingested_at
FROM weather_daily GROUP BY state, year, month

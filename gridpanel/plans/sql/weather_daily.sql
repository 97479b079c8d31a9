SELECT state, date, year(date)::INT AS year, month(date)::INT AS month,
       high AS temperature_max_f, low AS temperature_min_f, mean AS temperature_avg_f_reported,
       coalesce(mean, round((high + low) * 0.5, 2))::DECIMAL(10,2) AS temperature_avg_f,
       coalesce(rain, 0)::DECIMAL(10,2) AS precipitation_inches,
       coalesce(snow, 0)::DECIMAL(10,2) AS snowfall_inches,
       coalesce(wind, 0)::DECIMAL(10,2) AS wind_speed_avg_mph,
       CASE WHEN date IS NOT NULL THEN ingested_at END AS ingested_at
FROM measured_days

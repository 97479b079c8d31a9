SELECT state, date, temperature_avg_f, count(*) OVER season AS comparison_days,
       (round(sum(temperature_avg_f) OVER season * 100 / comparison_days) / 100)::DECIMAL(10,2) AS normal_f,
       (temperature_avg_f - normal_f)::DECIMAL(11,2) AS anomaly_f,
       (rank() OVER (season ORDER BY temperature_avg_f) - 1) / comparison_days AS colder_share
FROM weather_daily WHERE date IS NOT NULL AND temperature_avg_f IS NOT NULL
WINDOW season AS (PARTITION BY state, month)

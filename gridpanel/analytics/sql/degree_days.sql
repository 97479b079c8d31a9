SELECT d.*, price_residential, generation_natural_gas
FROM (
    SELECT state, year, month, count(*) AS days,
           sum(greatest(65 - temperature_avg_f, 0))::DECIMAL(20,2) AS heating_degree_days,
           sum(greatest(temperature_avg_f - 65, 0))::DECIMAL(20,2) AS cooling_degree_days
    FROM weather_daily WHERE date IS NOT NULL AND temperature_avg_f IS NOT NULL GROUP BY ALL
) d LEFT JOIN state_month_panel USING (state, year, month)

SELECT (floor(avg_temp_f / 10) * 10)::INT AS band_start_f, count(*) AS months, count(DISTINCT state) AS num_states,
       avg(price_residential) AS avg_price, median(price_residential::DOUBLE) AS median_price,
       max(num_states) OVER () >= 3 * min(num_states) OVER () AS imbalanced
FROM state_month_panel WHERE avg_temp_f IS NOT NULL AND price_residential IS NOT NULL GROUP BY band_start_f

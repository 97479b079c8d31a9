SELECT year, generation_profile, avg(price) AS avg_price_cents_per_kwh, count(DISTINCT state) AS num_states,
       max(num_states) OVER (PARTITION BY year) >= 3 * min(num_states) OVER (PARTITION BY year) AS imbalanced
FROM state_month_summary JOIN generation_profiles USING (state)
WHERE year IS NOT NULL GROUP BY year, generation_profile

-- raw_prices := landed_prices
-- raw_generation := landed_generation
-- raw_weather := landed_weather
SELECT * EXCLUDE (ingested_at) FROM state_month_summary

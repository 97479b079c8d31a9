-- clean_prices := standing_prices
-- clean_generation := standing_generation
-- weather_monthly := incremental_weather_refresh
SELECT * EXCLUDE (price_units, ingested_at) FROM state_month_summary

-- clean_prices := latest_prices
-- clean_generation := latest_generation
SELECT * EXCLUDE (price_units, ingested_at) FROM state_month_summary

-- raw_prices := price_updates
SELECT * FROM typed_prices

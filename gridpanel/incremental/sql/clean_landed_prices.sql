-- raw_prices := landed_prices
SELECT * FROM clean_prices

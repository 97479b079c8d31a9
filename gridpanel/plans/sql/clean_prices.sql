SELECT state, period, sectorid, price, price_units, footnote,
       period_date, year, month, ingested_at, source
FROM typed_prices WHERE price IS NOT NULL

SELECT state, period, sectorid, price, ingested_at, update_id FROM standing_prices

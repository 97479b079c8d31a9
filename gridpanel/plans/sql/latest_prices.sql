SELECT * FROM clean_prices WHERE state IS NOT NULL AND year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY state, year, month, sectorid ORDER BY ingested_at DESC, price DESC
) = 1

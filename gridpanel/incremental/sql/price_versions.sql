SELECT * FROM (
    SELECT state, period, year, month, sectorid, price, ingested_at, NULL::BIGINT AS update_id
    FROM clean_prices
    UNION ALL
    SELECT state, period, year, month, sectorid, price, ingested_at, update_id
    FROM typed_price_updates WHERE raw_text IS NULL OR price IS NOT NULL
)
WHERE state IS NOT NULL AND year IS NOT NULL AND sectorid IS NOT NULL

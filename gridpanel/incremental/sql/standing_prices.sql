SELECT *, NULL::VARCHAR AS price_units FROM price_versions
QUALIFY row_number() OVER (
    PARTITION BY state, period, sectorid ORDER BY ingested_at DESC, update_id DESC NULLS LAST, price DESC
) = 1 AND price IS NOT NULL

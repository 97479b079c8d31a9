SELECT * FROM clean_generation WHERE state IS NOT NULL AND year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY state, year, month, sectorid, fueltypeid ORDER BY ingested_at DESC, generation DESC
) = 1

SELECT * FROM (
    SELECT state, period, year, month, sectorid, fueltypeid, generation, ingested_at, NULL::BIGINT AS update_id
    FROM clean_generation
    UNION ALL
    SELECT state, period, year, month, sectorid, fueltypeid, generation, ingested_at, update_id
    FROM typed_generation_updates WHERE raw_text IS NULL OR generation IS NOT NULL
)
WHERE state IS NOT NULL AND year IS NOT NULL AND sectorid IS NOT NULL AND fueltypeid IS NOT NULL

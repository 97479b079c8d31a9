SELECT *, NULL::VARCHAR AS generation_units FROM generation_versions
QUALIFY row_number() OVER (
    PARTITION BY state, period, sectorid, fueltypeid ORDER BY ingested_at DESC, update_id DESC NULLS LAST, generation DESC
) = 1 AND generation IS NOT NULL

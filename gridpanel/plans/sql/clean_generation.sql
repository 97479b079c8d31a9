SELECT state, period, sectorid, fueltypeid, generation, generation_units, footnote,
       period_date, year, month, ingested_at, source
FROM typed_generation WHERE generation IS NOT NULL

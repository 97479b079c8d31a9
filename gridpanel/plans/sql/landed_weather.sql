-- The ingested records in the layout of the raw table.
SELECT *, NULL::TIMESTAMP AS ingested_at FROM ingest_weather

SELECT state, station, date, datatype, value, ingested_at
FROM dated_readings ANTI JOIN standing_corrections USING (state, station, date, datatype)
UNION ALL
SELECT * FROM standing_corrections

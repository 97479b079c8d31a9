SELECT state, station, date, datatype, value, ingested_at
FROM dated_weather_updates
WHERE station IS NOT NULL AND datatype IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state, station, date, datatype ORDER BY ingested_at DESC, update_id DESC) = 1

-- The largest usable reading of each kind per state and day, before anything is filled in.
SELECT state, date, max(ingested_at) AS ingested_at,
       max(reading) FILTER (datatype = 'TMAX') AS high,
       max(reading) FILTER (datatype = 'TMIN') AS low,
       max(reading) FILTER (datatype = 'TAVG') AS mean,
       max(reading) FILTER (datatype = 'PRCP') AS rain,
       max(reading) FILTER (datatype = 'SNOW') AS snow,
       max(reading) FILTER (datatype = 'AWND') AS wind
FROM (
    SELECT *, try_cast(round(try_cast(value::VARCHAR AS DECIMAL(38,20)), 2) AS DECIMAL(10,2)) AS reading
    FROM dated_readings
)
GROUP BY state, date

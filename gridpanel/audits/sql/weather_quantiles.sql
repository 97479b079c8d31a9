SELECT state, datatype, len(sorted) AS readings,
       sorted[(len(sorted) * 5 + 99) // 100] AS p05,
       sorted[(len(sorted) * 50 + 99) // 100] AS p50,
       sorted[(len(sorted) * 95 + 99) // 100] AS p95,
       sorted[(len(sorted) * 99 + 99) // 100] AS p99
FROM (
    SELECT state, datatype, list(value ORDER BY value) AS sorted
    FROM raw_weather
    WHERE isfinite(value) AND datatype IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNOW', 'AWND')
    GROUP BY datatype, ROLLUP (state)
)

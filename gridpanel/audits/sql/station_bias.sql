WITH own AS (
    SELECT state, station, date, datatype,
           max(try_cast(round(try_cast(value::VARCHAR AS DECIMAL(38,20)), 2) AS DECIMAL(10,2))) AS reading
    FROM dated_readings
    WHERE station IS NOT NULL AND date IS NOT NULL AND datatype IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNOW', 'AWND')
    GROUP BY state, station, date, datatype HAVING reading IS NOT NULL
), compared AS (
    SELECT *, reading - avg(reading) OVER other_stations AS difference, max(reading) OVER other_stations AS next_best
    FROM own
    WINDOW other_stations AS (
        PARTITION BY state, date, datatype ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT state, station, datatype, count(*) AS days, count(difference) AS compared_days,
       count(*) FILTER (reading > next_best) AS deciding_days,
       avg(difference) AS bias, avg(abs(difference)) AS mean_abs_difference
FROM compared
GROUP BY state, station, datatype

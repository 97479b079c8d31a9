SELECT year, month, count(*) AS readings, count(DISTINCT station) AS stations,
       count(DISTINCT (station, date)) AS station_days
FROM (SELECT *, year(date)::INT AS year, month(date)::INT AS month FROM dated_readings)
WHERE station IS NOT NULL AND date IS NOT NULL
GROUP BY ROLLUP (year, month) HAVING count(*) > 0

SELECT station, date + 1 AS gap_start, following - 1 AS gap_end, (following - date - 1)::INT AS missing_days
FROM (
    SELECT station, date, lead(date) OVER (PARTITION BY station ORDER BY date) AS following
    FROM dated_readings WHERE station IS NOT NULL AND date IS NOT NULL
)
WHERE following - date > 1

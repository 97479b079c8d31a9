WITH known AS (
    SELECT state, date, temperature_avg_f AS t, lead(temperature_avg_f) OVER by_date AS next_t,
           lead(date) OVER by_date - date AS apart
    FROM weather_daily WHERE date IS NOT NULL AND temperature_avg_f IS NOT NULL
    WINDOW by_date AS (PARTITION BY state ORDER BY date)
)
SELECT state, date, t AS temperature_avg_f, false AS interpolated FROM known
UNION ALL
SELECT state, date + step::INT, (round(100 * (t * apart + (next_t - t) * step) / apart) / 100)::DECIMAL(10,2), true
FROM (SELECT *, unnest(range(1, apart)) AS step FROM known WHERE apart <= 15)

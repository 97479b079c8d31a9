WITH extreme AS (
    SELECT state, date, 'heat' AS kind, high AS degrees FROM measured_days WHERE high >= 90
    UNION ALL SELECT state, date, 'cold', low FROM measured_days WHERE low <= 20
), spells AS (
    SELECT state, kind, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
           CASE kind WHEN 'heat' THEN max(degrees) ELSE min(degrees) END AS peak_f
    FROM (
        SELECT *, date - (row_number() OVER (PARTITION BY state, kind ORDER BY date))::INT AS spell
        FROM extreme WHERE date IS NOT NULL
    )
    GROUP BY state, kind, spell HAVING count(*) >= 3
)
SELECT s.*, price_residential
FROM spells s LEFT JOIN state_month_panel p
    ON p.state = s.state AND p.year = year(start_date) AND p.month = month(start_date)

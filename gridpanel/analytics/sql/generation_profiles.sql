SELECT state,
       coalesce(first(fuel ORDER BY total DESC, list_position(fuels, fuel)) FILTER (total IS NOT NULL), 'unknown')
           AS generation_profile,
       max(total) AS profile_generation, sum(total) AS total_generation
FROM (
    SELECT state, replace(measure, 'generation_', '') AS fuel, sum(amount) AS total,
           ['natural_gas', 'coal', 'nuclear', 'solar', 'wind', 'hydro'] AS fuels
    FROM state_month_summary UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS('^generation_')))
    WHERE state IS NOT NULL GROUP BY ALL
)
GROUP BY state

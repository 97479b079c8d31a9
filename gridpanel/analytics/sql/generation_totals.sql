SELECT ['state_year', 'state', 'year', 'all'][grouping(state, year) + 1] AS level, state, year,
       count(DISTINCT (state, year, month)) AS months,
       coalesce(sum(amount) FILTER (fuel IN ('natural_gas', 'coal')), 0) AS fossil,
       coalesce(sum(amount) FILTER (fuel = 'nuclear'), 0) AS nuclear,
       coalesce(sum(amount) FILTER (fuel IN ('solar', 'wind', 'hydro')), 0) AS renewable,
       sum(amount) AS total_generation,
       CASE WHEN total_generation > 0 THEN renewable / total_generation END AS renewable_share
FROM panel_generation GROUP BY CUBE (state, year) HAVING count(*) > 0

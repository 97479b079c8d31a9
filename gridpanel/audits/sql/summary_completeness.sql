SELECT year, measure, count(*) AS total_rows, count(value) AS filled_rows,
       count(DISTINCT state) FILTER (value IS NOT NULL) AS states_filled, min(value) AS lowest, max(value) AS highest
FROM (
    SELECT state, year, COLUMNS(* EXCLUDE (state, year, month, price_units, ingested_at))::DECIMAL(25,3)
    FROM state_month_summary
) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (state, year))))
GROUP BY year, measure

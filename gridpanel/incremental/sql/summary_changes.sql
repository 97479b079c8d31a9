WITH both_panels AS (
    SELECT 'old' AS side, * FROM state_month_panel UNION ALL SELECT 'new', * FROM incremental_summary_refresh
), cells AS (
    SELECT *
    FROM (
        SELECT side, state, year, month, COLUMNS(* EXCLUDE (side, state, year, month))::DECIMAL(25,3) FROM both_panels
    ) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (side, state, year, month))))
)
SELECT state, year, month, measure,
       CASE WHEN count(*) = 2 THEN 'updated' WHEN min(side) = 'new' THEN 'inserted' ELSE 'deleted' END AS row_change,
       max(value) FILTER (side = 'old') AS old_value,
       max(value) FILTER (side = 'new') AS new_value
FROM cells GROUP BY state, year, month, measure HAVING old_value IS DISTINCT FROM new_value

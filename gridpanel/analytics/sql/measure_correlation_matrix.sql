WITH cells AS (
    SELECT *
    FROM (
        SELECT row_number() OVER () AS id, COLUMNS(* EXCLUDE (state, year, month))::DOUBLE
        FROM (SELECT * FROM state_month_panel UNION ALL BY NAME SELECT NULL AS state)
    ) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (id))))
)
SELECT measure_x, measure_y, count(x + y) AS pairs,
       CASE WHEN min(x) FILTER (y IS NOT NULL) < max(x) FILTER (y IS NOT NULL)
             AND min(y) FILTER (x IS NOT NULL) < max(y) FILTER (x IS NOT NULL)
            THEN round(corr(x, y), 12) END AS correlation_coefficient
FROM cells a (id, measure_x, x) JOIN cells b (id, measure_y, y) USING (id)
WHERE measure_x < measure_y GROUP BY ALL

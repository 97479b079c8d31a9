SELECT table_name, year, measure, count(*) AS row_count, count(value) AS filled_rows, sum(value) AS control_total
FROM (
    SELECT 'clean_prices' AS table_name, year, measure, value
    FROM (SELECT year, COLUMNS('^price$')::DECIMAL(38,3) FROM clean_prices)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE year)))
    UNION ALL
    SELECT 'clean_generation' AS table_name, year, measure, value
    FROM (SELECT year, COLUMNS('^generation$')::DECIMAL(38,3) FROM clean_generation)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE year)))
    UNION ALL
    SELECT 'weather_daily' AS table_name, year, measure, value
    FROM (SELECT year, COLUMNS('temp|inches|mph')::DECIMAL(38,3) FROM weather_daily)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE year)))
    UNION ALL
    SELECT 'weather_monthly' AS table_name, year, measure, value
    FROM (SELECT year, COLUMNS('temp|inches|mph')::DECIMAL(38,3) FROM weather_monthly)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE year)))
    UNION ALL
    SELECT 'state_month_summary' AS table_name, year, measure, value
    FROM (SELECT year, COLUMNS('^price($|_[^u])|temp|inches|mph|generation')::DECIMAL(38,3) FROM state_month_summary)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE year)))
)
GROUP BY table_name, year, measure

SELECT *, year(period_date)::INT AS year, month(period_date)::INT AS month
FROM (
    SELECT * EXCLUDE (location, generation), location AS state, generation AS raw_text,
           CASE WHEN regexp_full_match(generation, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(round(try_cast(trim(generation) AS DECIMAL(38,15)), 3) AS DECIMAL(15,3)) END AS generation,
           CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}') AND period >= '0001'
                THEN try_cast(period || '-01' AS DATE) END AS period_date
    FROM raw_generation
)

SELECT *, year(period_date)::INT AS year, month(period_date)::INT AS month
FROM (
    SELECT * EXCLUDE (stateid, price), stateid AS state, price AS raw_text,
           CASE WHEN regexp_full_match(price, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(round(try_cast(trim(price) AS DECIMAL(38,15)), 2) AS DECIMAL(10,2)) END AS price,
           CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}') AND period >= '0001'
                THEN try_cast(period || '-01' AS DATE) END AS period_date
    FROM raw_prices
)

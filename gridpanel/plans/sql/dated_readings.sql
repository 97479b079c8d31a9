SELECT * EXCLUDE (date), date AS raw_text,
       CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
            THEN try_cast(left(date, 10) AS DATE) END AS date
FROM raw_weather

SELECT feed, field, raw_text, count(*) AS occurrences
FROM (
    SELECT 'prices' AS feed, 'price' AS field, raw_text FROM typed_prices WHERE price IS NULL
    UNION ALL SELECT 'prices', 'period', period FROM typed_prices WHERE period_date IS NULL
    UNION ALL SELECT 'generation', 'generation', raw_text FROM typed_generation WHERE generation IS NULL
    UNION ALL SELECT 'generation', 'period', period FROM typed_generation WHERE period_date IS NULL
    UNION ALL SELECT 'weather', 'date', raw_text FROM dated_readings WHERE date IS NULL
)
WHERE raw_text IS NOT NULL GROUP BY ALL

-- The figures that answer the everyday questions, without their explanations.
WITH summary AS MATERIALIZED (SELECT * FROM state_month_summary), figures(question_number, label, value) AS (
    SELECT 1, NULL::VARCHAR, max(price)::DOUBLE FROM summary WHERE year = 2023
    UNION ALL SELECT 2, NULL, avg(price) FROM summary WHERE state = 'QB' AND year = 2023 AND month = 7
    UNION ALL SELECT 3, NULL, min(lowest_temp_f) FROM summary WHERE year = 2023 AND month BETWEEN 6 AND 8
    UNION ALL SELECT 4, NULL, count(*) FROM summary WHERE price > 20
    UNION ALL SELECT 5, NULL, sum(generation_wind) FROM summary WHERE state != 'QB'
    UNION ALL (
        SELECT 6, state, avg(price_residential) AS mean FROM summary WHERE state IS NOT NULL
        GROUP BY state HAVING mean IS NOT NULL ORDER BY mean DESC, state LIMIT 5
    )
    UNION ALL SELECT 7, 'price_residential', avg(price_residential) FROM summary
    UNION ALL SELECT 7, 'price_commercial', avg(price_commercial) FROM summary
    UNION ALL SELECT 7, 'price_industrial', avg(price_industrial) FROM summary
    UNION ALL SELECT 8, year::VARCHAR, avg(price) FROM summary WHERE year IS NOT NULL GROUP BY year
    UNION ALL SELECT 9, NULL, NULL
)
SELECT *, question_number = 9 AS refused FROM figures

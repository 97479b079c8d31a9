SELECT state, year, month, x AS avg_temp_f, y AS price_residential,
       CASE WHEN count(DISTINCT x) OVER () > 1 AND count(DISTINCT y) OVER () > 1
            THEN corr(x, y) OVER () END AS correlation_coefficient,
       CASE WHEN count(DISTINCT x) OVER own > 1 AND count(DISTINCT y) OVER own > 1
            THEN corr(x, y) OVER own END AS state_coefficient
FROM (SELECT state, year, month, avg_temp_f AS x, price_residential AS y FROM state_month_summary)
WHERE x + y IS NOT NULL
WINDOW own AS (PARTITION BY state)

SELECT state, count(x + y) AS pairs,
       CASE WHEN min(x) FILTER (y IS NOT NULL) < max(x) FILTER (y IS NOT NULL)
             AND min(y) FILTER (x IS NOT NULL) < max(y) FILTER (x IS NOT NULL)
            THEN round(corr(x, y), 12) END AS correlation_coefficient,
       CASE WHEN abs(correlation_coefficient) < 0.3 THEN 'weak' WHEN abs(correlation_coefficient) < 0.7 THEN 'moderate'
            WHEN correlation_coefficient IS NOT NULL THEN 'strong' END AS strength,
       ['negative', 'none', 'positive'][sign(correlation_coefficient) + 2] AS direction
FROM (SELECT state, avg_temp_f AS x, price AS y FROM state_month_summary)
WHERE state IS NOT NULL GROUP BY state

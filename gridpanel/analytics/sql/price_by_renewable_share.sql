SELECT year,
       CASE WHEN renewable_share < 0.2 THEN 'low' WHEN renewable_share < 0.5 THEN 'medium'
            WHEN renewable_share IS NOT NULL THEN 'high' ELSE 'unknown' END AS band,
       count(*) AS num_states, avg(price) AS avg_price, min(price) AS lowest_price, max(price) AS highest_price,
       max(num_states) OVER (PARTITION BY year) >= 3 * min(num_states) OVER (PARTITION BY year) AS imbalanced
FROM (SELECT state, year, avg(price) AS price FROM state_month_panel GROUP BY ALL)
LEFT JOIN generation_totals USING (state, year)
GROUP BY year, band

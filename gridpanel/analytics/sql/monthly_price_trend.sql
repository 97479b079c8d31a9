SELECT year, month, (row_number() OVER (ORDER BY year, month))::INT AS point_number, avg(price) AS avg_price,
       avg(price_residential) AS avg_price_residential, avg(price_commercial) AS avg_price_commercial,
       avg(price_industrial) AS avg_price_industrial, count(DISTINCT state) AS num_states
FROM state_month_summary WHERE year IS NOT NULL GROUP BY year, month

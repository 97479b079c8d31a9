SELECT state, year, count(*) AS months, max(price_residential) AS top_residential_price,
       max(highest_temp_f) AS hottest_f, sum(generation_wind)::DECIMAL(35,3) AS wind_generation
FROM state_month_summary WHERE year >= 2021 AND month BETWEEN 6 AND 8 AND price <> 0 GROUP BY state, year

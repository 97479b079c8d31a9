SELECT (row_number() OVER (ORDER BY price_residential DESC, state, year, month, price))::INT AS place,
       state, year, month, price_residential, price, avg_temp_f
FROM state_month_summary WHERE price_residential IS NOT NULL QUALIFY place <= 100

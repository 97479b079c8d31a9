SELECT state, year, month, price,
       median(price::DECIMAL(11,3)) OVER around AS typical_price, (count(*) OVER around)::INT AS neighbours,
       highest_temp_f, lowest_temp_f
FROM state_month_panel
WINDOW around AS (
    PARTITION BY state ORDER BY year * 12 + month RANGE BETWEEN 6 PRECEDING AND 6 FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY neighbours >= 6 AND typical_price > 0 AND price >= 1.25 * typical_price

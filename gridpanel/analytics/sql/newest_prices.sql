SELECT (row_number() OVER (ORDER BY period_date DESC, state NULLS LAST, sectorid NULLS LAST, price))::INT AS place,
       period, state, sectorid, price
FROM clean_prices WHERE period_date IS NOT NULL QUALIFY place <= 5

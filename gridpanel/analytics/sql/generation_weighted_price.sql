SELECT year, month, count(*) AS num_states, avg(price) AS avg_price,
       sum(price::DOUBLE * generation) / sum(generation) AS weighted_price
FROM (SELECT state, year, month, sum(amount) AS generation FROM panel_generation GROUP BY ALL HAVING generation > 0)
JOIN state_month_panel USING (state, year, month)
GROUP BY ALL

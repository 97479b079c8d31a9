WITH panel AS (SELECT state, year, month, price, year * 12 + month AS t FROM state_month_panel)
SELECT p.state, p.year, p.month, p.price,
       (p.price - m.price)::DECIMAL(11,2) AS month_change,
       (p.price - y.price)::DECIMAL(11,2) AS year_change,
       CASE WHEN y.price > 0 THEN 100 * (p.price - y.price)::DOUBLE / y.price END AS year_change_pct,
       count(*) OVER last_twelve AS trailing_months,
       avg(p.price) OVER last_twelve AS trailing_avg_price
FROM panel p
LEFT JOIN panel m ON m.state = p.state AND m.t = p.t - 1
LEFT JOIN panel y ON y.state = p.state AND y.t = p.t - 12
WINDOW last_twelve AS (PARTITION BY p.state ORDER BY p.t RANGE 11 PRECEDING)

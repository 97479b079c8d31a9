SELECT state, month, count(*) AS years, avg(ratio) AS seasonal_index,
       min(ratio) AS lowest_ratio, max(ratio) AS highest_ratio
FROM (
    SELECT state, month, price_residential / avg(price_residential) OVER (PARTITION BY state, year) AS ratio
    FROM state_month_panel
    QUALIFY count(*) FILTER (price_residential > 0) OVER (PARTITION BY state, year) = 12
)
GROUP BY ALL

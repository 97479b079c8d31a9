WITH ranked AS (
    SELECT state, year, count(*) AS months,
           (round(sum(price_residential) * 100 / count(price_residential)) / 100)::DECIMAL(10,2) AS avg_price,
           rank() OVER (PARTITION BY year ORDER BY avg_price DESC) AS price_rank,
           count(*) OVER (PARTITION BY year) AS num_states
    FROM state_month_panel WHERE price_residential IS NOT NULL GROUP BY state, year
)
SELECT this.*, earlier.price_rank - this.price_rank AS rank_change
FROM ranked this LEFT JOIN ranked earlier ON earlier.state = this.state AND earlier.year = this.year - 1

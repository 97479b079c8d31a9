WITH arrivals AS (
    SELECT 'prices' AS feed, update_id, ingested_at FROM price_updates
    UNION ALL SELECT 'generation', update_id, ingested_at FROM generation_updates
    UNION ALL SELECT 'weather', update_id, ingested_at FROM weather_updates
), delays AS (
    SELECT *, date_diff('microsecond', ingested_at, max(ingested_at) OVER by_arrival) // 1000000 AS delay
    FROM arrivals WINDOW by_arrival AS (PARTITION BY feed ORDER BY update_id)
)
SELECT feed, ingested_at::DATE AS run_date, count(*) AS deliveries, count(DISTINCT update_id) AS updates,
       count(DISTINCT update_id) FILTER (delay > 86400) AS late_updates, max(delay) AS max_delay_seconds
FROM delays GROUP BY ALL

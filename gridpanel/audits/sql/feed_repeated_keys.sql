SELECT feed, state, period, sectorid, fueltypeid, count(*) AS row_count, count(DISTINCT value) > 1 AS conflicting,
       sum(value)::DECIMAL(25,3) AS summed_value,
       first(value ORDER BY ingested_at DESC, value DESC)::DECIMAL(15,3) AS latest_value
FROM (
    SELECT 'prices' AS feed, state, period, sectorid, NULL AS fueltypeid, price AS value, ingested_at FROM clean_prices
    UNION ALL
    SELECT 'generation', state, period, sectorid, fueltypeid, generation, ingested_at FROM clean_generation
)
GROUP BY ALL HAVING count(*) > 1

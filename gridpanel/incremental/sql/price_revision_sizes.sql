SELECT period, count(*) AS prices, count(change) AS revised, count(*) - count(price) AS withdrawn,
       avg(change) AS avg_change, max(abs(change))::DECIMAL(11,2) AS largest_change
FROM (
    SELECT period, standing.price, nullif(standing.price - earliest.price, 0) AS change
    FROM price_revision_history earliest LEFT JOIN upsert_prices standing USING (state, period, sectorid)
    WHERE revision = 1
)
GROUP BY period

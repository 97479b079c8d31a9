WITH records AS (
    SELECT feed, load_id, fetched_at,
           unnest(json_extract(CASE WHEN json_valid(body) THEN body END, '$.response.data[*]')) AS record
    FROM (SELECT 'prices' AS feed, * FROM price_pages UNION ALL SELECT 'generation', * FROM generation_pages)
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(record))) AS field
    FROM (SELECT *, count(*) OVER (PARTITION BY feed) AS all_records FROM records)
)
SELECT feed, field,
       CASE feed WHEN 'prices' THEN field IN ('period', 'stateid', 'sectorid', 'price', 'price-units')
            ELSE field IN ('period', 'location', 'sectorid', 'fueltypeid', 'generation', 'generation-units')
       END AS declared,
       count(*) AS records_with, max(all_records) - count(*) AS records_without,
       count(DISTINCT load_id) AS loads, min(fetched_at) AS first_seen
FROM fields GROUP BY feed, field

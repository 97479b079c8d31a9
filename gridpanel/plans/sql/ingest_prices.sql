SELECT load_id, page_offset, record_index::INT AS record_index,
       record ->> 'period' AS period,
       record ->> 'stateid' AS stateid,
       record ->> 'sectorid' AS sectorid,
       record ->> 'price' AS price,
       record ->> 'price-units' AS price_units,
       'EIA' AS source
FROM (
    SELECT load_id, page_offset, unnest(range(records)) AS record_index,
           unnest(json_extract(object, '$.response.data[*]')) AS record
    FROM read_price_pages WHERE verdict = 'kept' AND NOT load_failed
)

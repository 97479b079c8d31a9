SELECT load_id, page_offset, record_index::INT AS record_index,
       record ->> 'period' AS period,
       record ->> 'location' AS location,
       record ->> 'sectorid' AS sectorid,
       record ->> 'fueltypeid' AS fueltypeid,
       record ->> 'generation' AS generation,
       record ->> 'generation-units' AS generation_units,
       'EIA_GENERATION' AS source
FROM (
    SELECT load_id, page_offset, unnest(range(records)) AS record_index,
           unnest(json_extract(object, '$.response.data[*]')) AS record
    FROM read_generation_pages WHERE verdict = 'kept' AND NOT load_failed
)

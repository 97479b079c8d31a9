SELECT page_id, record_index::INT AS record_index, state,
       record ->> 'date' AS date,
       record ->> 'datatype' AS datatype,
       record ->> 'station' AS station,
       record ->> 'attributes' AS attributes,
       CASE WHEN json_type(record, 'value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (record ->> 'value')::DOUBLE END AS value,
       'NOAA' AS source
FROM (
    SELECT page_id, state, unnest(range(records)) AS record_index,
           unnest(json_extract(object, '$.results[*]')) AS record
    FROM read_weather_pages JOIN stations USING (station_id) WHERE good
)

-- Every landed page as a client would have met it, reading a load's offsets in order.
WITH parsed AS (
    SELECT *, try_cast(json_extract_string(object, '$.response.total') AS BIGINT) AS total,
           list_sort([[key, json_extract_string(object, '$.response.data[0]."' || key || '"')]
                      FOR key IN json_keys(object, '$.response.data[0]')]) AS first_record,
           CASE WHEN json_type(object, '$.response.data') = 'ARRAY'
                THEN json_array_length(object, '$.response.data')::BIGINT END AS records,
           page_id < max(page_id) OVER (PARTITION BY load_id, page_offset) AS superseded
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS object FROM generation_pages)
), ended AS (
    SELECT *,
           CASE WHEN superseded THEN NULL
                WHEN records IS NULL OR status IS NULL OR status >= 400 THEN 'failed'
                WHEN records = 0 THEN 'empty_page'
                WHEN row_number() OVER (PARTITION BY load_id, superseded, first_record ORDER BY page_offset) > 1
                    THEN 'repeated_page'
                WHEN total <= sum(records) OVER (PARTITION BY load_id, superseded ORDER BY page_offset)
                    THEN 'total_reached'
                WHEN records < page_size THEN 'short_page' END AS ending
    FROM parsed
), classified AS (
    SELECT *,
           CASE WHEN superseded THEN 'superseded'
                WHEN page_offset > min(page_offset) FILTER (ending IS NOT NULL) OVER (PARTITION BY load_id)
                    THEN 'unread'
                WHEN ending IN ('failed', 'empty_page', 'repeated_page') THEN replace(ending, '_page', '')
                ELSE 'kept' END AS verdict
    FROM ended
)
SELECT *, bool_or(verdict = 'failed') OVER (PARTITION BY load_id) AS load_failed FROM classified

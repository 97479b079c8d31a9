SELECT page_id, load_id, station_id, window_start, page_offset, status,
       CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'http_status' ELSE 'bad_body' END AS reason,
       bool_or(good) OVER (PARTITION BY load_id, station_id, window_start, page_offset) AS recovered
FROM read_weather_pages QUALIFY NOT good

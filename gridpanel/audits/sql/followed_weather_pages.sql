-- Each weather page, and whether it is full although the page after it never landed well.
SELECT *, good AND records >= page_size AND NOT list_contains(good_offsets, page_offset + page_size) AS truncated
FROM (
    SELECT *, list(page_offset) FILTER (good) OVER (PARTITION BY load_id, station_id, window_start) AS good_offsets
    FROM read_weather_pages
)

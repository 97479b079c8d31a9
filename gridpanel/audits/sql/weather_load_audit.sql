SELECT state, window_start, count(*) AS pages, count(*) FILTER (NOT good) AS failed_pages,
       sum(records)::BIGINT AS records, count(*) FILTER (truncated) AS truncated_pages
FROM followed_weather_pages LEFT JOIN stations USING (station_id) GROUP BY ALL

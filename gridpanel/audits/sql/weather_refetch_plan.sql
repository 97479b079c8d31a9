WITH landed AS (SELECT * FROM read_weather_pages), needed AS (
    SELECT station_id, window_start, window_end, 0::BIGINT AS page_offset FROM landed
    UNION SELECT station_id, window_start, window_end, page_offset FROM landed
    UNION SELECT station_id, window_start, window_end, page_offset + page_size
          FROM landed WHERE good AND records >= page_size
), lacking AS (
    SELECT station_id, window_start, window_end, page_offset,
           CASE WHEN count(page_id) > 0 THEN 'failed' WHEN page_offset = 0 THEN 'never_requested' ELSE 'truncated' END
               AS reason
    FROM needed LEFT JOIN landed USING (station_id, window_start, window_end, page_offset)
    GROUP BY station_id, window_start, window_end, page_offset HAVING count(*) FILTER (good) = 0
), complete AS (
    SELECT * FROM needed ANTI JOIN lacking USING (station_id, window_start, window_end)
), open AS (
    SELECT * FROM (
        SELECT station_id, state, window_start AS half_year,
               unnest(generate_series(window_start, window_end, INTERVAL 1 DAY))::DATE AS day
        FROM weather_request_plan
    ) days ANTI JOIN complete c ON c.station_id = days.station_id AND day BETWEEN window_start AND window_end
), unasked AS (
    SELECT *, day - (row_number() OVER (PARTITION BY station_id ORDER BY day))::INT AS run
    FROM open ANTI JOIN needed n ON n.station_id = open.station_id AND day BETWEEN window_start AND window_end
)
SELECT DISTINCT open.station_id, state, window_start, window_end, page_offset, reason
FROM open JOIN lacking l ON l.station_id = open.station_id AND day BETWEEN window_start AND window_end
UNION ALL
SELECT station_id, state, min(day), max(day), 0, 'never_requested'
FROM unasked GROUP BY station_id, state, half_year, run

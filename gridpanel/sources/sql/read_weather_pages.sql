SELECT *, object IS NOT NULL AS good, coalesce(json_array_length(object, '$.results'), 0)::BIGINT AS records
FROM (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*[{]') THEN body END AS object
    FROM weather_pages
)

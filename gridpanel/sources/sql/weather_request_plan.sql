SELECT station_id, state, half::DATE AS window_start,
       least((half + INTERVAL 6 MONTH)::DATE - 1, DATE '2026-06-14') AS window_end
FROM (SELECT *, unnest(generate_series(DATE '2020-01-01', DATE '2026-06-14', INTERVAL 6 MONTH)) AS half FROM stations)

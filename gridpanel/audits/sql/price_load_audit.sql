SELECT load_id, pages_landed, failed, coalesce(fetched, 0) AS records, earliest_period, latest_period,
       reported_total, reported_total - coalesce(fetched, 0) AS shortfall
FROM (
    SELECT load_id, count(*) AS pages_landed, bool_or(load_failed) AS failed,
           max(total) FILTER (NOT load_failed AND verdict NOT IN ('superseded', 'unread')) AS reported_total
    FROM read_price_pages GROUP BY load_id
)
LEFT JOIN (
    SELECT load_id, count(*) AS fetched, min(period) FILTER (is_month) AS earliest_period,
           max(period) FILTER (is_month) AS latest_period
    FROM (
        SELECT *, regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])') AND period >= '0001' AS is_month
        FROM ingest_prices
    )
    GROUP BY load_id
) USING (load_id)

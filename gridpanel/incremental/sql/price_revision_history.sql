WITH moments AS (
    SELECT * FROM price_versions
    QUALIFY row_number() OVER (
        PARTITION BY state, period, sectorid, ingested_at ORDER BY update_id DESC NULLS LAST, price DESC
    ) = 1
), changes AS (
    SELECT * FROM moments
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY state, period, sectorid ORDER BY ingested_at)
)
SELECT state, period, sectorid, (count(price) OVER in_time)::INT AS revision, price,
       ingested_at AS valid_from, lead(ingested_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY state, period, sectorid ORDER BY ingested_at)
QUALIFY price IS NOT NULL

WITH RECURSIVE linked AS MATERIALIZED (SELECT state, peer FROM state_similarities WHERE similarity >= 0.8),
reached (state, origin) AS (
    SELECT state, state FROM state_month_panel
    UNION
    SELECT peer, origin FROM reached JOIN linked USING (state)
)
SELECT state, min(origin) AS region, count(*) AS region_size,
       (SELECT count(*) FROM linked WHERE linked.state = reached.state) AS links
FROM reached GROUP BY state

SELECT feed, state, date_trunc('month', max(day))::DATE AS latest_month,
       date_diff('month', latest_month, max(latest_month) OVER (PARTITION BY feed))::INT AS months_behind
FROM (
    SELECT 'prices' AS feed, state, period_date AS day FROM clean_prices WHERE sectorid = 'ALL'
    UNION ALL SELECT 'weather', state, date FROM dated_readings WHERE value IS NOT NULL
    UNION ALL SELECT 'generation', state, period_date FROM clean_generation
    WHERE sectorid = '99' AND fueltypeid IN ('NG', 'COL', 'NUC', 'SUN', 'WND', 'HYC')
)
WHERE state IS NOT NULL AND day IS NOT NULL GROUP BY feed, state

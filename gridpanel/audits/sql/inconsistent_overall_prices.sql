SELECT state, year, month, price, list_min(sectors) AS lowest_sector_price, list_max(sectors) AS highest_sector_price
FROM (
    SELECT *, [price_residential, price_commercial, price_industrial, price_transportation, price_other] AS sectors
    FROM state_month_panel WHERE price_residential + price_commercial + price_industrial IS NOT NULL
)
WHERE price < lowest_sector_price OR price > highest_sector_price

WITH leaders AS (
    SELECT state, year, fuel AS leading_fuel FROM panel_generation GROUP BY state, year, fuel
    QUALIFY row_number() OVER (
        PARTITION BY state, year
        ORDER BY sum(amount) DESC, list_position(['natural_gas', 'coal', 'nuclear', 'solar', 'wind', 'hydro'], fuel)
    ) = 1
), runs AS (
    SELECT *, year - row_number() OVER (PARTITION BY state, leading_fuel ORDER BY year) AS run FROM leaders
)
SELECT this.state, this.year, this.leading_fuel, earlier.leading_fuel AS previous_fuel,
       coalesce(earlier.leading_fuel <> this.leading_fuel, false) AS switched,
       min(this.year) OVER (PARTITION BY this.state, this.leading_fuel, run) AS leading_since
FROM runs this LEFT JOIN leaders earlier ON earlier.state = this.state AND earlier.year = this.year - 1

"""Definitions and code mappings for the three feeds, and the schema of every input table."""

from dataclasses import dataclass

MONTH_KEY = ("state", "year", "month")

# Feed codes and the output columns they map to.
OVERALL_PRICE_SECTOR = "ALL"
SECTOR_COLUMNS = {
    "RES": "price_residential",
    "COM": "price_commercial",
    "IND": "price_industrial",
    "TRA": "price_transportation",
    "OTH": "price_other",
}
OVERALL_GENERATION_SECTOR = "99"
FUEL_COLUMNS = {
    "NG": "generation_natural_gas",
    "COL": "generation_coal",
    "NUC": "generation_nuclear",
    "SUN": "generation_solar",
    "WND": "generation_wind",
    "HYC": "generation_hydro",
}
DATATYPE_COLUMNS = {
    "TMAX": "temperature_max_f",
    "TMIN": "temperature_min_f",
    "PRCP": "precipitation_inches",
    "AWND": "wind_speed_avg_mph",
    "SNOW": "snowfall_inches",
    "TAVG": "temperature_avg_f_reported",
}

PRICE_MEASURES = ("price", *SECTOR_COLUMNS.values())
TEMPERATURE_MEASURES = (
    "avg_temp_max_f",
    "avg_temp_min_f",
    "avg_temp_f",
    "highest_temp_f",
    "lowest_temp_f",
)
WEATHER_MEASURES = (
    *TEMPERATURE_MEASURES,
    "total_precipitation_inches",
    "total_snowfall_inches",
    "avg_wind_speed_mph",
    "days_with_precipitation",
    "days_with_snow",
)
GENERATION_MEASURES = tuple(FUEL_COLUMNS.values())
MEASURES = (*PRICE_MEASURES, *WEATHER_MEASURES, *GENERATION_MEASURES)
FUELS = tuple(column.removeprefix("generation_") for column in GENERATION_MEASURES)

SUMMARY_DESCRIPTIONS = {
    "state": "Place code of the price feed: a state, or a larger area that the feed reports on",
    "year": "Calendar year",
    "month": "Calendar month, from 1 to 12",
    "price": "Retail electricity price over all customers (cents per kWh)",
    "price_units": "Unit of the price, as the feed words it",
    **{
        column: f"Retail electricity price for {column.removeprefix('price_')} customers (cents per kWh)"
        for column in SECTOR_COLUMNS.values()
    },
    "avg_temp_max_f": "Mean of the daily highs (degrees Fahrenheit)",
    "avg_temp_min_f": "Mean of the daily lows (degrees Fahrenheit)",
    "avg_temp_f": "Mean of the daily means, or of midpoints where none is reported (degrees Fahrenheit)",
    "highest_temp_f": "Highest daily high (degrees Fahrenheit)",
    "lowest_temp_f": "Lowest daily low (degrees Fahrenheit)",
    "total_precipitation_inches": "Sum of daily precipitation (inches)",
    "total_snowfall_inches": "Sum of daily snowfall (inches)",
    "avg_wind_speed_mph": "Mean daily wind speed, a day without a reading counting as 0 (miles per hour)",
    "days_with_precipitation": "Days on which precipitation was above 0 (days)",
    "days_with_snow": "Days on which snowfall was above 0 (days)",
    "ingested_at": "When the month's latest weather reading was loaded (UTC)",
    "transformed_at": "Time of the run that wrote the row (UTC)",
    **{
        f"generation_{fuel}": f"Net generation from {fuel.replace('_', ' ')} (thousand MWh)"
        for fuel in FUELS
    },
}


@dataclass(frozen=True)
class MonthlyFeed:
    """Configuration for one of the two offset-paginated monthly feeds.

    A ``guarded`` feed has stricter checks: an HTTP error fails the load, and pagination also stops once the reported
    total is reached or, with ``stops_at_repeats``, at a page whose start duplicates that of an earlier page.
    """

    name: str
    source: str
    place_field: str
    code_fields: tuple[str, ...]
    measure: str
    measure_type: str
    guarded: bool
    stops_at_repeats: bool = False

    @property
    def record_fields(self) -> tuple[str, ...]:
        """The declared fields of a record, as named in the source feed."""
        return (
            "period",
            self.place_field,
            *self.code_fields,
            self.measure,
            f"{self.measure}-units",
        )

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return tuple(field.replace("-", "_") for field in self.record_fields)

    @property
    def key(self) -> tuple[str, ...]:
        """The natural key columns of a cleaned record. Uniqueness is not guaranteed."""
        return ("state", "period", *self.code_fields)

    @property
    def pages_table(self) -> str:
        return f"{self.measure}_pages"

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def clean_table(self) -> str:
        return f"clean_{self.name}"

    @property
    def updates_table(self) -> str:
        return f"{self.measure}_updates"


PRICES = MonthlyFeed(
    name="prices",
    source="EIA",
    place_field="stateid",
    code_fields=("sectorid",),
    measure="price",
    measure_type="decimal(10,2)",
    guarded=False,
)
GENERATION = MonthlyFeed(
    name="generation",
    source="EIA_GENERATION",
    place_field="location",
    code_fields=("sectorid", "fueltypeid"),
    measure="generation",
    measure_type="decimal(15,3)",
    guarded=True,
    stops_at_repeats=True,
)
MONTHLY_FEEDS = (PRICES, GENERATION)

UPDATE_TABLES = {
    "prices": "price_updates",
    "generation": "generation_updates",
    "weather": "weather_updates",
}

WEATHER_SOURCE = "NOAA"
WEATHER_FIELDS = (
    "date string, datatype string, station string, attributes string, value double"
)

_RESPONSE_FIELDS = "page_offset bigint, page_size int, fetched_at timestamp_ntz, status int, error string, body string"
_OFFSET_PAGE_SCHEMA = f"page_id bigint, load_id string, {_RESPONSE_FIELDS}"
_PRICE_FIELDS = ", ".join(
    f"{name} string" for name in (*PRICES.raw_columns, "footnote")
)
_GENERATION_FIELDS = ", ".join(
    f"{name} string" for name in (*GENERATION.raw_columns, "footnote")
)

INPUT_SCHEMAS = {
    "stations": "station_id string, state string",
    "price_pages": _OFFSET_PAGE_SCHEMA,
    "generation_pages": _OFFSET_PAGE_SCHEMA,
    "weather_pages": (
        f"page_id bigint, load_id string, station_id string, window_start date, window_end date, {_RESPONSE_FIELDS}"
    ),
    "raw_prices": f"{_PRICE_FIELDS}, ingested_at timestamp_ntz, source string",
    "raw_generation": f"{_GENERATION_FIELDS}, ingested_at timestamp_ntz, source string",
    "raw_weather": f"{WEATHER_FIELDS}, state string, ingested_at timestamp_ntz, source string",
    "price_updates": f"update_id bigint, {_PRICE_FIELDS}, ingested_at timestamp_ntz",
    "generation_updates": f"update_id bigint, {_GENERATION_FIELDS}, ingested_at timestamp_ntz",
    "weather_updates": f"update_id bigint, {WEATHER_FIELDS}, state string, ingested_at timestamp_ntz",
}

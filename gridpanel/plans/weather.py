"""Aggregate raw weather readings by state and day, then roll them up by state and month."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.parsing import evaluate_once, require_parsed, parse_day
from gridpanel.operators.reshape import pivot_columns
from gridpanel.plans.clean import add_transformed_at
from gridpanel.schemas import DATATYPE_COLUMNS, MONTH_KEY
from gridpanel.sources.inputs import read_input
from gridpanel.sources.stored import read_latest_stored
from gridpanel.storage.tables import Warehouse

TEMPERATURE_DATATYPES = ("TMAX", "TMIN", "TAVG")
# Measures that stations tend to omit when the value is zero.
AMOUNT_COLUMNS = ("precipitation_inches", "snowfall_inches", "wind_speed_avg_mph")

# Null out values that overflow decimal(10,2) when rounded. NaN compares greater than any number, so it is nulled too.
VALID_VALUE_SQL = "CASE WHEN abs(value) < 99999999.995D THEN value END"


def parse_reading_dates(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the ``date`` column as a date. Unparseable values become null, or raise an error if ``strict``."""
    parsed_date = (
        require_parsed(parse_day("date"), "date") if strict else parse_day("date")
    )
    return raw.select(
        *(name for name in raw.columns if name != "date"),
        evaluate_once(date=parsed_date),
    )


def aggregate_daily_weather(
    readings: DataFrame, zero_filled: Collection[str] = AMOUNT_COLUMNS
) -> DataFrame:
    """Aggregate parsed readings by state and day, taking the maximum of each datatype across all stations.

    Nulls in the ``zero_filled`` measures are replaced with 0. If no mean temperature is reported,
    it falls back to the midpoint of the high and the low.
    """
    daily_max = (
        readings.withColumn("value", F.expr(VALID_VALUE_SQL))
        .groupBy("state", "date")
        .agg(
            *pivot_columns("max(value)", "datatype", DATATYPE_COLUMNS),
            F.max("ingested_at").alias("ingested_at"),
        )
    )
    # Rounding is monotonic, so it is applied once to each daily maximum rather than to every reading.
    rounded = daily_max.withColumns(
        {
            name: F.expr(f"coalesce({name}, 0)" if name in zero_filled else name).cast(
                "decimal(10,2)"
            )
            for name in DATATYPE_COLUMNS.values()
        }
    )
    midpoint_sql = (
        "cast((temperature_max_f + temperature_min_f) * 0.5 AS decimal(10,2))"
    )
    return rounded.selectExpr(
        "state",
        "date",
        "year(date) AS year",
        "month(date) AS month",
        "temperature_max_f",
        "temperature_min_f",
        "temperature_avg_f_reported",
        f"coalesce(temperature_avg_f_reported, {midpoint_sql}) AS temperature_avg_f",
        *AMOUNT_COLUMNS,
        "IF(date IS NULL, NULL, ingested_at) AS ingested_at",
    )


def monthly_weather(daily: DataFrame) -> DataFrame:
    """Compute means, extremes, totals and counts of precipitation and snow days per state and month."""
    # With at most 31 days, neither avg's six-decimal scale nor floating-point error in sums affects two-place rounding.
    measures = {
        "avg_temp_max_f": "avg(temperature_max_f)",
        "avg_temp_min_f": "avg(temperature_min_f)",
        "avg_temp_f": "avg(temperature_avg_f)",
        "highest_temp_f": "max(temperature_max_f)",
        "lowest_temp_f": "min(temperature_min_f)",
        "total_precipitation_inches": "sum(cast(precipitation_inches AS double))",
        "total_snowfall_inches": "sum(cast(snowfall_inches AS double))",
        "avg_wind_speed_mph": "avg(wind_speed_avg_mph)",
    }
    return daily.groupBy(*MONTH_KEY).agg(
        *(
            F.expr(f"try_cast({aggregate} AS decimal(10,2)) AS {name}")
            for name, aggregate in measures.items()
        ),
        F.expr("count_if(precipitation_inches > 0) AS days_with_precipitation"),
        F.expr("count_if(snowfall_inches > 0) AS days_with_snow"),
        F.expr("max(ingested_at) AS ingested_at"),
    )


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw weather table and parse its dates."""
    return parse_reading_dates(read_input(spark, data_dir, "raw_weather"))


def read_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored daily weather table, falling back to deriving it from the raw readings."""
    stored = read_latest_stored(spark, data_dir, "weather_daily")
    return (
        aggregate_daily_weather(read_readings(spark, data_dir))
        if stored is None
        else stored
    )


def read_daily_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read daily rows with non-null dates. Use only their temperatures: the raw fallback scan skips other datatypes."""
    if (stored := read_latest_stored(spark, data_dir, "weather_daily")) is not None:
        return stored.where("date IS NOT NULL")
    readings = read_readings(spark, data_dir).where(
        F.col("datatype").isin(*TEMPERATURE_DATATYPES)
    )
    return aggregate_daily_weather(readings.where("date IS NOT NULL"), zero_filled=())


def weather_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Overwrite ``weather_daily``. Readings without a valid date are grouped into one null-date row per state."""
    df = add_transformed_at(
        aggregate_daily_weather(read_readings(spark, data_dir)), run_time
    )
    return (
        Warehouse(spark, output_dir).store("weather_daily", df).drop("transformed_at")
    )


def weather_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Overwrite ``weather_monthly`` with the monthly rollup of the daily rows."""
    df = add_transformed_at(
        monthly_weather(aggregate_daily_weather(read_readings(spark, data_dir))),
        run_time,
    )
    return (
        Warehouse(spark, output_dir).store("weather_monthly", df).drop("transformed_at")
    )

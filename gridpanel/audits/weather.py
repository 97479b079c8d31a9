"""Audits of weather readings for missing, imputed and implausible values."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.functions.statistics import rounded_mean
from gridpanel.operators.ordered import ranked_quantile, compute_value_ranks
from gridpanel.plans.weather import aggregate_daily_weather, read_daily, read_readings
from gridpanel.schemas import DATATYPE_COLUMNS, MONTH_KEY
from gridpanel.sources.inputs import read_input

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


@dataclass(frozen=True)
class WeatherBounds:
    """Plausibility thresholds for daily weather values."""

    lowest_temperature_f: float = -80
    highest_temperature_f: float = 135
    precipitation_inches: float = 50
    snowfall_inches: float = 100
    wind_mph: float = 200


def aggregate_station_months(readings: DataFrame) -> DataFrame:
    """Return a ``readings`` count and a ``day_bits`` bitmask of reporting days for each station and month."""
    return (
        readings.where("station IS NOT NULL AND date IS NOT NULL")
        .groupBy(
            "station", F.year("date").alias("year"), F.month("date").alias("month")
        )
        .agg(
            F.count("*").alias("readings"),
            F.expr("bit_or(shiftleft(1L, day(date))) AS day_bits"),
        )
    )


def find_station_gaps(readings: DataFrame) -> DataFrame:
    """Return the date ranges with no readings between each station's reporting days.

    Only the first and last day of each consecutive run within a month are sorted, usually two rows per month.
    """
    run_boundaries = (
        aggregate_station_months(readings)
        .withColumn("opening", F.expr("day_bits & ~shiftleft(day_bits, 1)"))
        .withColumn("closing", F.expr("day_bits & ~shiftright(day_bits, 1)"))
        .withColumn("day", F.expr("explode(sequence(1, 31))"))
        .where("getbit(opening | closing, day) = 1")
        .selectExpr(
            "station",
            "make_date(year, month, day) AS date",
            "getbit(opening, day) = 1 AS opens",
        )
    )
    return (
        run_boundaries.withColumn(
            "previous",
            F.lag("date").over(Window.partitionBy("station").orderBy("date")),
        )
        .where("opens AND datediff(date, previous) > 1")
        .selectExpr(
            "station",
            "date_add(previous, 1) AS gap_start",
            "date_sub(date, 1) AS gap_end",
            "datediff(date, previous) - 1 AS missing_days",
        )
    )


def find_rule_violations(
    daily: DataFrame, bounds: WeatherBounds = WeatherBounds()
) -> DataFrame:
    """Return one row per state, day and violated plausibility rule."""
    high = "temperature_max_f"
    low = "temperature_min_f"
    mean = "temperature_avg_f_reported"
    rules = {
        "low_above_high": f"{low} > {high}",
        "mean_outside_range": f"({mean} > {high} AND {mean} > {low}) OR ({mean} < {high} AND {mean} < {low})",
        "temperature_out_of_bounds": (
            f"least({high}, {low}, {mean}) < {bounds.lowest_temperature_f}"
            f" OR greatest({high}, {low}, {mean}) > {bounds.highest_temperature_f}"
        ),
        "negative_amount": "least(precipitation_inches, snowfall_inches, wind_speed_avg_mph) < 0",
        "amount_out_of_bounds": (
            f"precipitation_inches > {bounds.precipitation_inches}"
            f" OR snowfall_inches > {bounds.snowfall_inches} OR wind_speed_avg_mph > {bounds.wind_mph}"
        ),
    }
    violations_sql = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    checked = daily.where("date IS NOT NULL").selectExpr(
        "state", "date", f"explode(array({violations_sql})) AS rule"
    )
    return checked.where("rule IS NOT NULL")


def compute_monthly_coverage(readings: DataFrame) -> DataFrame:
    """Count observed days and imputed values per state and month."""
    unfilled = aggregate_daily_weather(
        readings.where("date IS NOT NULL"), zero_filled=()
    )
    return unfilled.groupBy(*MONTH_KEY).agg(
        F.expr("day(last_day(min(date))) AS calendar_days"),
        F.expr("count(*) AS days_reported"),
        F.expr("count(temperature_avg_f) AS days_with_temperature"),
        F.expr(
            "count(temperature_avg_f) - count(temperature_avg_f_reported) AS days_from_midpoint"
        ),
        F.expr("count_if(precipitation_inches IS NULL) AS precipitation_filled"),
        F.expr("count_if(snowfall_inches IS NULL) AS snowfall_filled"),
        F.expr("count_if(wind_speed_avg_mph IS NULL) AS wind_filled"),
        rounded_mean("wind_speed_avg_mph").alias("measured_wind_mph"),
    )


def compute_reading_quantiles(raw_df: DataFrame) -> DataFrame:
    """Compute exact quantiles per datatype, both by state and across all states (reported with a null state).

    Instruments report few distinct values, so pre-aggregating by value reduces the data as much as a quantile sketch.
    """
    finite_df = raw_df.where(
        F.col("datatype").isin(*DATATYPE_COLUMNS) & (F.abs("value") < float("inf"))
    )
    value_counts = finite_df.groupBy("state", "datatype", "value").agg(
        F.count("*").alias("readings")
    )
    with_overall = value_counts.withColumn(
        "state", F.expr("explode(array(state, NULL))")
    )
    return (
        compute_value_ranks(
            with_overall, ["state", "datatype"], "value", weight="readings"
        )
        .groupBy("state", "datatype")
        .agg(
            F.sum("equal").alias("readings"),
            *(
                ranked_quantile("value", probability).alias(name)
                for name, probability in QUANTILES.items()
            ),
        )
    )


def compute_station_counts(readings: DataFrame) -> DataFrame:
    """Count readings, distinct stations and distinct station-days per month, per year and overall.

    A station's reporting days in a month fit in one bitmask, so exact counts are as cheap as an approximate sketch.
    """
    totals = F.sum("readings").alias("readings"), F.count_distinct("station").alias(
        "stations"
    )
    station_days = F.sum(F.bit_count("day_bits")).alias("station_days")
    return (
        aggregate_station_months(readings)
        .rollup("year", "month")
        .agg(*totals, station_days)
    )


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's outages: gaps with no readings between reporting days."""
    return find_station_gaps(read_readings(spark, data_dir))


def implausible_weather_days(
    spark: SparkSession, data_dir: str, bounds: WeatherBounds = WeatherBounds()
) -> DataFrame:
    """Find days with physically impossible weather, such as a low above the high, and the rules they violate."""
    return find_rule_violations(read_daily(spark, data_dir), bounds)


def weather_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observation coverage for each monthly weather row, and its mean wind speed excluding imputed values."""
    return compute_monthly_coverage(read_readings(spark, data_dir))


def weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5th, 50th, 95th and 99th percentiles of each datatype as a baseline for outlier detection."""
    return compute_reading_quantiles(read_input(spark, data_dir, "raw_weather"))


def reporting_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of the station network over time, in readings, stations and station-days."""
    return compute_station_counts(read_readings(spark, data_dir))

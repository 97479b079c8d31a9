"""Incrementally update daily and monthly weather from late-arriving and corrected readings.

A correction can lower a maximum, so each affected day is recomputed from all its readings. The raw table, by far
the largest, is read only on initial load, when its readings are cast, column-pruned and stored by month. Each
delivery reads only the months it affects. Corrections are stored separately and applied on top of those readings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.concurrency import run_concurrently
from gridpanel.functions.dates import with_year_and_month
from gridpanel.functions.parsing import evaluate_once, parse_day
from gridpanel.incremental.quarantine import quarantine
from gridpanel.operators.joins import unmatched
from gridpanel.operators.reshape import latest_per_key
from gridpanel.plans.weather import (
    aggregate_daily_weather,
    parse_reading_dates,
    monthly_weather,
)
from gridpanel.schemas import INPUT_SCHEMAS, MONTH_KEY
from gridpanel.sources.inputs import read_input
from gridpanel.storage.keyed import KeyedTable, Touched
from gridpanel.storage.tables import Warehouse
from gridpanel.storage.workspace import materialize, create_empty_df

READING_KEY = ("state", "station", "date", "datatype")
READING_COLUMNS = (*READING_KEY, "value", "ingested_at")
DAY_KEY = ("state", "date")
CORRECTION_ORDER_COLUMNS = ("ingested_at", "update_id")


def get_accepted_readings(updates: DataFrame) -> DataFrame:
    """Return the updates that have a state, station, datatype and valid date."""
    return (
        parse_reading_dates(updates)
        .dropna(subset=list(READING_KEY))
        .select(*READING_COLUMNS, "update_id")
    )


def get_rejected_readings(updates: DataFrame) -> DataFrame:
    """Return the updates that fail validation, unchanged except for an added ``cause`` column."""
    key_missing = F.expr("state IS NULL OR station IS NULL OR datatype IS NULL")
    cause = F.when(key_missing, "missing_key").when(
        parse_day("date").isNull(), "invalid_date"
    )
    return updates.select("*", evaluate_once(cause=cause)).where("cause IS NOT NULL")


def get_affected_days(accepted_df: DataFrame) -> Touched:
    """Return the state-days affected by the accepted updates."""
    return Touched.of(
        with_year_and_month(accepted_df.select(*DAY_KEY).distinct(), "date"), DAY_KEY
    )


def get_latest_corrections(accepted_df: DataFrame) -> DataFrame:
    """Return the latest update for each reading. Null values are retained because they mark withdrawals."""
    latest_df = latest_per_key(
        accepted_df.select(*READING_COLUMNS, "update_id"),
        READING_KEY,
        CORRECTION_ORDER_COLUMNS,
    )
    return with_year_and_month(latest_df, "date")


def apply_corrections(readings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace all readings that match a correction's key with that correction. Dates must already be parsed."""
    unmatched_df = unmatched(readings, corrections, READING_KEY)
    return unmatched_df.select(*READING_COLUMNS).unionByName(
        corrections.select(*READING_COLUMNS)
    )


class CurrentWeather:
    """Maintains the corrections table and the daily and monthly tables derived from it and ``raw_df``.

    ``prefix`` is prepended to the table names, as in ``current_weather_daily``.
    """

    def __init__(
        self, warehouse: Warehouse, raw_df: DataFrame, prefix: str = "current"
    ):
        self.warehouse = warehouse
        self.corrections = KeyedTable(
            warehouse, f"{prefix}_weather_corrections", READING_KEY
        )
        self.daily = KeyedTable(warehouse, f"{prefix}_weather_daily", DAY_KEY)
        self.monthly = KeyedTable(warehouse, f"{prefix}_weather_monthly", MONTH_KEY)
        self.readings = warehouse.table(f"{prefix}_weather_readings")
        self._raw = raw_df

    def start_days(self) -> None:
        """Initialize the readings table, the daily table and an empty corrections table if they do not exist."""
        if not self.readings.exists():
            readings = with_year_and_month(
                parse_reading_dates(self._raw).select(*READING_COLUMNS), "date"
            )
            # Skip repartitioning when the scan already uses all cores, which avoids the pipeline's largest shuffle.
            is_small = (
                readings.rdd.getNumPartitions()
                < self.warehouse.spark.sparkContext.defaultParallelism
            )
            self.readings.replace(readings, by_month=DAY_KEY, gather=is_small)
        if not self.daily.exists():
            empty_updates = create_empty_df(
                self.warehouse.spark, INPUT_SCHEMAS["weather_updates"]
            )
            self.corrections.create(
                get_latest_corrections(get_accepted_readings(empty_updates)).schema
            )
            self.daily.start(aggregate_daily_weather(self.readings.read()))

    def start(self) -> None:
        """Initialize any missing tables."""
        self.start_days()
        self.monthly.start(monthly_weather(self.daily.read()))

    def apply_to_days(self, updates: DataFrame) -> Touched:
        """Merge updates into the corrections table and recompute their days. Return the affected state-days."""
        incoming_df = with_year_and_month(get_accepted_readings(updates), "date")
        days = get_affected_days(incoming_df)
        if not days.count:
            return days
        stored_df = self.corrections.versions(days).select(
            *incoming_df.columns, F.lit(True).alias("is_stored")
        )
        versions = stored_df.unionByName(
            incoming_df.withColumn("is_stored", F.lit(False))
        ).drop("year", "month")
        # A stored correction takes precedence over an incoming duplicate, so only newer corrections are written.
        latest_df = materialize(
            latest_per_key(versions, READING_KEY, CORRECTION_ORDER_COLUMNS)
        )
        new_corrections = with_year_and_month(
            latest_df.where("NOT is_stored").drop("is_stored"), "date"
        )
        readings = days.candidates(self.readings.read_months(days.months))
        run_concurrently(
            self.warehouse.spark,
            lambda: self.corrections.change(new_corrections),
            lambda: self.daily.change(
                days.confirmed(
                    aggregate_daily_weather(apply_corrections(readings, latest_df))
                )
            ),
        )
        return days

    def apply(self, updates: DataFrame) -> None:
        """Update the daily and monthly tables and quarantine rejected updates.

        Every key in the delivery is recomputed whether or not it changed, so reapplying the delivery after
        an interrupted run repairs any stale tables.
        """

        def merge_updates() -> None:
            months = self.apply_to_days(updates).widened(MONTH_KEY)
            if months.count:
                self.monthly.change(monthly_weather(self.daily.read_grouped(months)))

        rejected_df = get_rejected_readings(updates)
        run_concurrently(
            self.warehouse.spark,
            merge_updates,
            lambda: quarantine(self.warehouse, "weather_updates", rejected_df),
        )


def incremental_weather_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply ``weather_updates`` to only the affected days and months, and return the monthly table."""
    weather = CurrentWeather(
        Warehouse(spark, output_dir), read_input(spark, data_dir, "raw_weather")
    )
    weather.start()
    weather.apply(read_input(spark, data_dir, "weather_updates"))
    return weather.monthly.read()

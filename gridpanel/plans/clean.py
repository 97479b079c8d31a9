"""Parse raw monthly records into typed, cleaned tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridpanel.functions.dates import timestamp_literal
from gridpanel.functions.parsing import (
    evaluate_once,
    require_parsed,
    parse_decimal,
    parse_period,
)
from gridpanel.schemas import GENERATION, PRICES, MonthlyFeed
from gridpanel.sources.inputs import read_input
from gridpanel.sources.stored import read_latest_stored
from gridpanel.storage.tables import Warehouse


def add_transformed_at(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add a ``transformed_at`` column containing the run timestamp."""
    return df.withColumn("transformed_at", timestamp_literal(run_time))


def cast_records(raw: DataFrame, feed: MonthlyFeed, strict: bool = False) -> DataFrame:
    """Cast the measure, derive year and month from the period, and rename the location column to ``state``.

    Unparseable values become null, or raise an error if ``strict``. No rows are dropped; other columns pass through.
    """
    value = parse_decimal(feed.measure, feed.measure_type)
    period_date = parse_period("period")
    if strict:
        value = require_parsed(value, feed.measure)
        period_date = require_parsed(period_date, "period")
    column_overrides = {feed.measure: f"_value AS {feed.measure}"}
    lineage_columns = [
        name for name in ("ingested_at", "source") if name in raw.columns
    ]
    data_columns = [
        name for name in raw.columns if name not in (feed.place_field, *lineage_columns)
    ]
    return raw.select(
        "*", evaluate_once(_value=value, period_date=period_date)
    ).selectExpr(
        f"{feed.place_field} AS state",
        *(column_overrides.get(name, f"`{name}`") for name in data_columns),
        "period_date",
        "year(period_date) AS year",
        "month(period_date) AS month",
        *lineage_columns,
    )


def clean_records(raw: DataFrame, feed: MonthlyFeed, strict: bool = False) -> DataFrame:
    """Cast the records and drop those with a null measure. Codes are not normalized, and duplicates are kept."""
    return cast_records(raw, feed, strict).where(f"{feed.measure} IS NOT NULL")


def read_clean(spark: SparkSession, data_dir: str, feed: MonthlyFeed) -> DataFrame:
    """Read a feed's stored cleaned table, falling back to deriving it from the raw table."""
    stored = read_latest_stored(spark, data_dir, feed.clean_table)
    return (
        clean_records(read_input(spark, data_dir, feed.raw_table), feed)
        if stored is None
        else stored
    )


def clean_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite ``clean_prices`` with the numeric raw prices, rounded to two decimals, plus year and month."""
    return _store_clean(
        PRICES, data_dir, Warehouse(spark, output_dir), run_time, strict
    )


def clean_generation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite ``clean_generation`` with the numeric raw amounts, rounded to three decimals, plus year and month."""
    return _store_clean(
        GENERATION, data_dir, Warehouse(spark, output_dir), run_time, strict
    )


def _store_clean(
    feed: MonthlyFeed,
    data_dir: str,
    warehouse: Warehouse,
    run_time: datetime | None,
    strict: bool,
) -> DataFrame:
    """Write a feed's cleaned table partitioned by year, so that a backfill can overwrite a single year."""
    df = clean_records(
        read_input(warehouse.spark, data_dir, feed.raw_table), feed, strict
    )
    return warehouse.store(
        feed.clean_table, add_transformed_at(df, run_time), by_year=True
    ).drop("transformed_at")

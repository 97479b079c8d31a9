"""Streaming jobs that monitor feed ingestion."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpanel.functions.parsing import parse_day, parse_period
from gridpanel.operators.joins import union_all
from gridpanel.operators.spells import merge_date_ranges
from gridpanel.plans.weather import parse_reading_dates
from gridpanel.storage.keyed import KeyedTable, Touched
from gridpanel.storage.tables import Warehouse
from gridpanel.streaming.runner import (
    StreamJob,
    create_foreach_batch_job,
    deduplicate_updates,
)

_SPELL_SCHEMA = "station string, first_day date, last_day date, days int, readings bigint, latest boolean"


def aggregate_hourly_counts(updates: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the record count, null measure count and period range per feed and ingestion hour."""
    feed_columns = {
        "prices": ("price", parse_period("period")),
        "generation": ("generation", parse_period("period")),
        "weather": ("value", parse_day("date")),
    }
    records = union_all(
        updates[feed].select(
            F.lit(feed).alias("feed"),
            "ingested_at",
            F.isnull(value).alias("empty"),
            day.alias("day"),
        )
        for feed, (value, day) in feed_columns.items()
    )
    return (
        records.groupBy("feed", F.window("ingested_at", "1 hour"))
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(empty) AS null_measures"),
            F.expr("left(cast(min(day) AS string), 7) AS earliest_period"),
            F.expr("left(cast(max(day) AS string), 7) AS latest_period"),
        )
        .selectExpr("feed", "window.start AS hour_start", "* EXCEPT (feed, window)")
    )


def track_hourly_load_counts(
    updates: Mapping[str, DataFrame], warehouse: Warehouse
) -> StreamJob:
    """Maintain ``hourly_load_counts``. It grows by only three rows an hour, so each micro-batch overwrites it."""
    counts = aggregate_hourly_counts(updates)
    table = warehouse.table("hourly_load_counts")
    table.create(counts.schema)
    return create_foreach_batch_job(
        counts,
        warehouse,
        table.name,
        lambda batch_df, _: table.replace(batch_df),
        table.read,
        "complete",
    )


def track_station_spells(updates: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain ``station_spells``, each station's ranges of consecutive reporting days.

    Each micro-batch's dates are merged with their stations' stored ranges, so a late reading can bridge two ranges.
    """
    table = KeyedTable(warehouse, "station_spells", ["station"])
    table.create(_SPELL_SCHEMA)
    readings = deduplicate_updates(
        parse_reading_dates(updates).select("update_id", "station", "date").dropna()
    )

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        days = Touched.of(
            batch_df.groupBy("station", "date").agg(F.count("*").alias("readings")),
            ["station", "date"],
        )
        # Counts are additive, so skip a batch replayed after a crash to avoid double counting.
        if not days.count or table.last_changed_by(run_id):
            return
        new_ranges = days.rows.selectExpr(
            "station", "date AS first_day", "date AS last_day", "readings"
        )
        ranges = (
            table.read(days.widened(["station"]))
            .select(*new_ranges.columns)
            .unionByName(new_ranges)
        )
        merged = merge_date_ranges(
            ranges,
            ["station"],
            "first_day",
            "last_day",
            F.sum("readings").alias("readings"),
        )
        last_report_date = F.max("last_day").over(Window.partitionBy("station"))
        table.change(
            merged.withColumn("latest", F.col("last_day") == last_report_date),
            run_id=run_id,
        )

    return create_foreach_batch_job(
        readings, warehouse, table.name, process_batch, table.read
    )

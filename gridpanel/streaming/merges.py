"""Merge update streams into stored tables, using the same merge logic as the batch jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.incremental.panel import CurrentPanel, Delivery
from gridpanel.incremental.records import CurrentRecords
from gridpanel.incremental.weather import CurrentWeather
from gridpanel.operators.joins import union_all
from gridpanel.schemas import INPUT_SCHEMAS, UPDATE_TABLES
from gridpanel.storage.tables import Warehouse
from gridpanel.storage.workspace import materialize, create_empty_df
from gridpanel.streaming.runner import StreamJob, create_foreach_batch_job


def merge_record_stream(updates: DataFrame, records: CurrentRecords) -> StreamJob:
    """Merge each micro-batch of price or generation updates into an initialized table."""
    return create_foreach_batch_job(
        updates,
        records.warehouse,
        records.table.name,
        lambda batch_df, _: records.apply(batch_df),
        records.read,
    )


def merge_weather_stream(updates: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain daily weather from streamed readings only, starting with an empty table."""
    weather = CurrentWeather(
        warehouse,
        create_empty_df(warehouse.spark, INPUT_SCHEMAS["raw_weather"]),
        prefix="streamed",
    )
    weather.start_days()
    return create_foreach_batch_job(
        updates,
        warehouse,
        weather.daily.name,
        lambda batch_df, _: weather.apply_to_days(batch_df),
        weather.daily.read,
    )


def merge_panel_streams(
    updates: Mapping[str, DataFrame], panel: CurrentPanel
) -> StreamJob:
    """Merge the ``prices``, ``generation`` and ``weather`` streams into an initialized panel.

    Each stream advances independently, but all run in one query, so the panel has a single writer.
    """
    tagged_df = union_all(
        updates[feed].select(F.struct("*").alias(feed)) for feed in UPDATE_TABLES
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        incoming_df = materialize(batch_df)
        feeds = {
            feed: incoming_df.where(f"{feed} IS NOT NULL").select(f"{feed}.*")
            for feed in UPDATE_TABLES
        }
        panel.apply(Delivery(**feeds))

    return create_foreach_batch_job(
        tagged_df, panel.warehouse, panel.table.name, process_batch, panel.table.read
    )

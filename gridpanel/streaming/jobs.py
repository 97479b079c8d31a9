"""Streaming job entry points, wired to their landing directories and static tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from gridpanel.incremental.panel import CurrentPanel
from gridpanel.incremental.records import CurrentRecords
from gridpanel.schemas import GENERATION, UPDATE_TABLES
from gridpanel.sources.inputs import read_input
from gridpanel.storage.tables import Warehouse
from gridpanel.streaming.merges import (
    merge_panel_streams,
    merge_record_stream,
    merge_weather_stream,
)
from gridpanel.streaming.monitors import track_hourly_load_counts, track_station_spells
from gridpanel.streaming.pages import ingest_weather_stream, track_loads
from gridpanel.streaming.prices import alert_on_prices, clean_price_stream
from gridpanel.streaming.runner import StreamJob, read_landing_stream


@dataclass(frozen=True)
class StreamConfig:
    """Source and sink configuration for a streaming job.

    New Parquet files arrive under ``<landing_dir>/<table>``, and ``files_per_batch`` optionally limits the files
    per micro-batch for each table. ``data_dir`` contains the stations and the raw tables used to initialize a job.
    """

    warehouse: Warehouse
    landing_dir: str
    data_dir: str
    files_per_batch: Mapping[str, int] = field(default_factory=dict)

    def arriving(self, table: str) -> DataFrame:
        return read_landing_stream(
            self.warehouse.spark,
            f"{self.landing_dir}/{table}",
            table,
            self.files_per_batch.get(table),
        )

    def arriving_updates(self) -> dict[str, DataFrame]:
        return {feed: self.arriving(table) for feed, table in UPDATE_TABLES.items()}

    def fixed(self, table: str) -> DataFrame:
        return read_input(self.warehouse.spark, self.data_dir, table)


def stream_ingest_weather(setup: StreamConfig) -> StreamJob:
    """Ingest incoming pages into a raw weather table exactly once, even after a crash."""
    return ingest_weather_stream(
        setup.arriving("weather_pages"), setup.fixed("stations"), setup.warehouse
    )


def stream_generation_loads(setup: StreamConfig) -> StreamJob:
    """Track the status of each generation load: open, complete or failed."""
    return track_loads(setup.arriving("generation_pages"), GENERATION, setup.warehouse)


def stream_clean_prices(setup: StreamConfig) -> StreamJob:
    """Maintain a typed, deduplicated log of price updates."""
    return clean_price_stream(setup.arriving("price_updates"), setup.warehouse)


def stream_generation_upserts(setup: StreamConfig) -> StreamJob:
    """Merge each micro-batch of generation updates into ``current_generation``."""
    generation = CurrentRecords(setup.warehouse, GENERATION)
    generation.start(setup.fixed("raw_generation"))
    return merge_record_stream(setup.arriving("generation_updates"), generation)


def stream_weather_daily(setup: StreamConfig) -> StreamJob:
    """Build daily weather from streamed readings only, recomputing a day whenever one of its readings changes."""
    return merge_weather_stream(setup.arriving("weather_updates"), setup.warehouse)


def stream_summary_refresh(setup: StreamConfig) -> StreamJob:
    """Merge all three streams into ``current_panel``, with each feed advancing independently."""
    return merge_panel_streams(
        setup.arriving_updates(),
        CurrentPanel.started_from(setup.warehouse, setup.data_dir),
    )


def stream_price_alerts(setup: StreamConfig) -> StreamJob:
    """Flag incoming prices that differ from their baseline by ten percent or more for manual review."""
    return alert_on_prices(
        setup.arriving("price_updates"), setup.fixed("raw_prices"), setup.warehouse
    )


def stream_load_counts(setup: StreamConfig) -> StreamJob:
    """Track hourly record counts per feed to reveal feeds that stall or start sending nulls."""
    return track_hourly_load_counts(setup.arriving_updates(), setup.warehouse)


def stream_station_spells(setup: StreamConfig) -> StreamJob:
    """Track each station's ranges of consecutive reporting days. Gaps between ranges are outages."""
    return track_station_spells(setup.arriving("weather_updates"), setup.warehouse)

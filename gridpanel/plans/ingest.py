"""Ingest landed API responses into raw tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.concurrency import run_concurrently
from gridpanel.functions.dates import timestamp_literal
from gridpanel.schemas import GENERATION, PRICES, MonthlyFeed
from gridpanel.sources.inputs import read_input
from gridpanel.sources.paging import LandedLoads
from gridpanel.sources.weather_pages import (
    find_skipped_requests,
    extract_weather_records,
)
from gridpanel.storage.tables import TableVersion, Warehouse


@dataclass(frozen=True)
class RawLoad:
    """The records and failures extracted from one feed's landed responses, and their target tables."""

    table: str
    records: DataFrame
    failure_table: str
    failures: DataFrame
    keep_schema: bool = False

    def stage(
        self,
        warehouse: Warehouse,
        run_time: datetime | None = None,
        run_id: str | None = None,
    ) -> TableVersion:
        """Write the failure table and stage a new version of the raw table without publishing it.

        Raises if there are no records, so that a feed outage cannot overwrite valid data with an empty table.
        """
        audit_cols = {"ingested_at": timestamp_literal(run_time)}
        staged, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(self.table).stage(
                self.records.withColumns(audit_cols),
                keep_schema=self.keep_schema,
                allow_empty=False,
                run_id=run_id,
            ),
            lambda: warehouse.table(self.failure_table).replace(
                self.failures.withColumns(audit_cols).hint("rebalance")
            ),
        )
        return staged

    def store(
        self, warehouse: Warehouse, run_time: datetime | None = None
    ) -> DataFrame:
        """Overwrite the raw table and return its stored rows."""
        table = warehouse.table(self.table)
        table.publish(self.stage(warehouse, run_time))
        return table.read()


def build_monthly_load(pages: DataFrame, feed: MonthlyFeed) -> RawLoad:
    """Extract the raw records and failed loads of an offset-paginated feed. Guarded feeds reject schema changes."""
    loads = LandedLoads.of(pages, feed)
    records = loads.records().withColumn("source", F.lit(feed.source))
    return RawLoad(
        feed.raw_table,
        records,
        f"failed_{feed.measure}_loads",
        loads.failures(),
        feed.guarded,
    )


def build_weather_load(pages: DataFrame, stations: DataFrame) -> RawLoad:
    """Extract the raw readings and skipped requests of the weather feed."""
    return RawLoad(
        "raw_weather",
        extract_weather_records(pages, stations),
        "skipped_weather_requests",
        find_skipped_requests(pages),
    )


def get_raw_loaders(
    spark: SparkSession, data_dir: str
) -> dict[str, Callable[[], RawLoad]]:
    """Map each raw table to a function that builds its ``RawLoad`` from the landed responses in ``data_dir``."""

    def read_landed(table: str) -> DataFrame:
        return read_input(spark, data_dir, table)

    return {
        "raw_prices": lambda: build_monthly_load(read_landed("price_pages"), PRICES),
        "raw_generation": lambda: build_monthly_load(
            read_landed("generation_pages"), GENERATION
        ),
        "raw_weather": lambda: build_weather_load(
            read_landed("weather_pages"), read_landed("stations")
        ),
    }


def ingest_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Overwrite ``raw_prices`` with the records of every price load that did not fail."""
    return _ingest("raw_prices", spark, data_dir, output_dir, run_time)


def ingest_generation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Overwrite the rows of ``raw_generation`` with the records of every generation load that did not fail."""
    return _ingest("raw_generation", spark, data_dir, output_dir, run_time)


def ingest_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Overwrite ``raw_weather`` with the readings of every valid response from a station listed in ``stations``."""
    return _ingest("raw_weather", spark, data_dir, output_dir, run_time)


def _ingest(
    table: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    run_time: datetime | None,
) -> DataFrame:
    load = get_raw_loaders(spark, data_dir)[table]()
    return load.store(Warehouse(spark, output_dir), run_time).drop(
        "extra", "ingested_at"
    )

"""The daily job: rebuild all eight tables from landed responses.

The run ID is the run timestamp, which is recorded in each table's version file. Restarting a run with the same
timestamp therefore skips the completed tables and resumes with the rest.
"""

import logging
import time
from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from gridpanel.concurrency import run_concurrently
from gridpanel.functions.dates import to_naive_utc
from gridpanel.plans.clean import clean_records, add_transformed_at
from gridpanel.plans.ingest import RawLoad, get_raw_loaders
from gridpanel.plans.summary import build_summary, add_column_comments
from gridpanel.plans.weather import (
    aggregate_daily_weather,
    parse_reading_dates,
    monthly_weather,
)
from gridpanel.schemas import GENERATION, PRICES, MonthlyFeed
from gridpanel.sources.stored import SUMMARY_TABLE
from gridpanel.storage.tables import (
    EmptyTableError,
    SchemaChangeError,
    TableVersion,
    Warehouse,
)

log = logging.getLogger(__name__)

T = TypeVar("T")

REFRESHED_TABLES = (
    "raw_prices",
    "raw_generation",
    "raw_weather",
    "clean_prices",
    "clean_generation",
    "weather_daily",
    "weather_monthly",
    SUMMARY_TABLE,
)


class DailyRefresh:
    """One run of the daily job. A failed table write is retried once, after ``retry_delay`` seconds."""

    def __init__(
        self,
        warehouse: Warehouse,
        data_dir: str,
        run_time: datetime | None = None,
        retry_delay: float = 0,
    ):
        self._warehouse = warehouse
        self._data_dir = data_dir
        self._run_time = to_naive_utc(run_time)
        self._run_id = self._run_time.isoformat()
        self._retry_delay = retry_delay

    def run(self) -> dict[str, int]:
        """Build the tables that this run has not yet completed and return the row count written per table."""
        read = self._warehouse.read
        self._ingest()
        run_concurrently(
            self._warehouse.spark,
            partial(self._clean, PRICES),
            partial(self._clean, GENERATION),
            self._weather,
        )
        summary = build_summary(
            read("clean_prices"), read("weather_monthly"), read("clean_generation")
        )
        self._write(
            SUMMARY_TABLE,
            add_column_comments(add_transformed_at(summary, self._run_time)),
        )
        return {
            name: self._warehouse.table(name).version().rows_written
            for name in REFRESHED_TABLES
        }

    def _ingest(self) -> None:
        """Stage the raw tables, and publish them only after every feed has staged successfully."""

        def stage(loader: Callable[[], RawLoad]) -> TableVersion:
            return loader().stage(self._warehouse, self._run_time, self._run_id)

        loaders = get_raw_loaders(self._warehouse.spark, self._data_dir)
        pending = [name for name in loaders if not self._finished(name)]
        jobs = [
            partial(self._retried, name, partial(stage, loaders[name]))
            for name in pending
        ]
        for name, staged in zip(
            pending, run_concurrently(self._warehouse.spark, *jobs)
        ):
            self._retried(name, partial(self._warehouse.table(name).publish, staged))

    def _clean(self, feed: MonthlyFeed) -> None:
        df = clean_records(self._warehouse.read(feed.raw_table), feed)
        self._write(
            feed.clean_table, add_transformed_at(df, self._run_time), by_year=True
        )

    def _weather(self) -> None:
        read = self._warehouse.read
        self._write(
            "weather_daily",
            add_transformed_at(
                aggregate_daily_weather(parse_reading_dates(read("raw_weather"))),
                self._run_time,
            ),
        )
        self._write(
            "weather_monthly",
            add_transformed_at(monthly_weather(read("weather_daily")), self._run_time),
        )

    def _write(self, name: str, df: DataFrame, by_year: bool = False) -> None:
        if not self._finished(name):
            table = self._warehouse.table(name)
            self._retried(
                name, lambda: table.replace(df, by_year=by_year, run_id=self._run_id)
            )

    def _finished(self, name: str) -> bool:
        return self._warehouse.table(name).last_written_by(self._run_id)

    def _retried(self, name: str, step: Callable[[], T]) -> T:
        try:
            return step()
        except (EmptyTableError, SchemaChangeError):
            raise
        except Exception as error:
            log.warning(
                "%s failed (%s); trying once more in %g s",
                name,
                type(error).__name__,
                self._retry_delay,
            )
            time.sleep(self._retry_delay)
            return step()


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    retry_delay: float = 0,
    namespace: str | None = None,
) -> DataFrame:
    """Rebuild every table from the responses landed in ``data_dir`` and return the stored summary.

    If ``namespace`` is given, the eight tables are then published to that namespace in the session catalog.
    """
    warehouse = Warehouse(spark, output_dir)
    log.info(
        "Rows written: %s",
        DailyRefresh(warehouse, data_dir, run_time, retry_delay).run(),
    )
    if namespace:
        warehouse.export(namespace, *REFRESHED_TABLES)
    return warehouse.read(SUMMARY_TABLE).drop("ingested_at", "transformed_at")

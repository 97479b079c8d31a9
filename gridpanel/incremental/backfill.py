"""Backfill one year of cleaned prices from landed API responses."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.concurrency import run_concurrently
from gridpanel.functions.dates import timestamp_literal, to_naive_utc
from gridpanel.operators.joins import unmatched
from gridpanel.plans.clean import clean_records, read_clean, add_transformed_at
from gridpanel.plans.ingest import build_monthly_load
from gridpanel.schemas import PRICES
from gridpanel.sources.inputs import read_input
from gridpanel.storage.tables import Table, Warehouse
from gridpanel.storage.workspace import measure

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillReport:
    """Counts of the existing rows removed and the replacement rows written by a backfill."""

    removed: int
    written: int


def prepare_backfill_prices(
    pages: DataFrame, year: int, run_time: datetime | None = None
) -> DataFrame:
    """Extract and clean one year of prices from landed API responses and flag them as ``backfilled``."""
    run_time = to_naive_utc(run_time)
    raw_df = build_monthly_load(pages, PRICES).records.withColumn(
        "ingested_at", timestamp_literal(run_time)
    )
    clean_df = clean_records(raw_df, PRICES).where(
        F.col("state").isNotNull() & (F.col("year") == year)
    )
    return add_transformed_at(clean_df, run_time).withColumn("backfilled", F.lit(True))


def backfill(table: Table, backfill_df: DataFrame, year: int) -> BackfillReport:
    """Overwrite the year's rows for each state in ``backfill_df``. Other years are neither read nor written."""
    backfill_df, metrics = measure(backfill_df)
    if not metrics["rows"]:
        return BackfillReport(removed=0, written=0)
    existing_df = table.read([year])
    retained_df = unmatched(
        existing_df, backfill_df.select("state").distinct(), ["state"]
    )
    final_count = table.replace_years(
        retained_df.unionByName(backfill_df, allowMissingColumns=True), [year]
    )
    report = BackfillReport(
        removed=existing_df.count() + metrics["rows"] - final_count,
        written=metrics["rows"],
    )
    log.info("%s: %s", table.name, report)
    return report


def backfill_price_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2023
) -> DataFrame:
    """Backfill a year of ``clean_prices`` from ``price_pages``, initializing a missing table from the raw prices."""
    table = Warehouse(spark, output_dir).table(PRICES.clean_table)

    def init_table() -> None:
        if not table.exists():
            table.replace(
                add_transformed_at(read_clean(spark, data_dir, PRICES)), by_year=True
            )

    backfill_df, _ = run_concurrently(
        spark,
        lambda: prepare_backfill_prices(
            read_input(spark, data_dir, "price_pages"), year
        ),
        init_table,
    )
    backfill(table, backfill_df, year)
    result_df = table.read()
    backfilled_expr = (
        "backfilled <=> true" if "backfilled" in result_df.columns else "false"
    )
    return result_df.selectExpr(
        "state",
        "period",
        "year",
        "sectorid",
        "price",
        f"{backfilled_expr} AS backfilled",
    )

"""Build the cleaned and summary tables from catalog tables and publish them to the catalog."""

import logging
from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.concurrency import run_concurrently
from gridpanel.functions.dates import to_naive_utc
from gridpanel.operators.joins import union_all
from gridpanel.plans.clean import clean_records, add_transformed_at
from gridpanel.plans.summary import build_summary, add_column_comments
from gridpanel.plans.weather import (
    aggregate_daily_weather,
    parse_reading_dates,
    monthly_weather,
)
from gridpanel.schemas import GENERATION, PRICES
from gridpanel.sources.inputs import read_catalog_input, read_input
from gridpanel.sources.stored import TABLE_DEPENDENCIES, SUMMARY_TABLE
from gridpanel.storage.tables import Warehouse

log = logging.getLogger(__name__)

NAMESPACE = "gridpanel"
RAW_TABLES = ("raw_prices", "raw_generation", "raw_weather")

_BUILDERS = {
    "clean_prices": partial(clean_records, feed=PRICES),
    "clean_generation": partial(clean_records, feed=GENERATION),
    "weather_daily": lambda raw: aggregate_daily_weather(parse_reading_dates(raw)),
    "weather_monthly": monthly_weather,
    SUMMARY_TABLE: build_summary,
}
PUBLISHED_TABLES = tuple(_BUILDERS)


def publish_tables(
    warehouse: Warehouse,
    raw_table_names: Mapping[str, str],
    namespace: str,
    tables: Collection[str] = PUBLISHED_TABLES,
    run_time: datetime | None = None,
) -> dict[str, int]:
    """Build the given tables in a namespace, overwriting data and schema, and return the row count written per table.

    ``raw_table_names`` maps each required raw table to its catalog name. Other dependencies are read from the
    namespace, so each table can be built in a separate run. Data files are written to the warehouse, and the catalog
    entry is updated only after the write completes. Nothing else in the namespace changes.
    """
    if unknown := set(tables) - set(PUBLISHED_TABLES):
        raise ValueError(
            f"Unknown tables {sorted(unknown)}; choose from {', '.join(PUBLISHED_TABLES)}."
        )
    spark, run_time = warehouse.spark, to_naive_utc(run_time)

    def read_source(name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_catalog_input(spark, raw_table_names[name], name)
        return spark.table(f"{namespace}.{name}")

    def publish(name: str) -> int:
        df = add_transformed_at(
            _BUILDERS[name](*map(read_source, TABLE_DEPENDENCIES[name])), run_time
        )
        row_count = warehouse.table(name).replace(
            add_column_comments(df) if name == SUMMARY_TABLE else df
        )
        warehouse.export(namespace, name)
        return row_count

    row_counts, pending = {}, set(tables)
    while ready := sorted(
        name for name in pending if pending.isdisjoint(TABLE_DEPENDENCIES[name])
    ):
        row_counts.update(
            zip(
                ready,
                run_concurrently(spark, *(partial(publish, name) for name in ready)),
            )
        )
        pending -= set(ready)
    return row_counts


def compute_control_totals(
    spark: SparkSession, namespace: str, tables: Collection[str] = PUBLISHED_TABLES
) -> DataFrame:
    """Compute the row count, non-null count and exact sum per published table, year and decimal column."""

    def compute_table_totals(name: str) -> DataFrame:
        df = spark.table(f"{namespace}.{name}")
        totals_sql = ", ".join(
            f"struct('{column}' AS measure, count(*) AS row_count, count({column}) AS filled_rows, "
            f"cast(sum({column}) AS decimal(38,3)) AS control_total)"
            for column, dtype in df.dtypes
            if dtype.startswith("decimal")
        )
        yearly_totals = df.groupBy("year").agg(F.expr(f"array({totals_sql}) AS totals"))
        return yearly_totals.select(
            F.lit(name).alias("table_name"), "year", F.inline("totals")
        )

    return union_all(map(compute_table_totals, tables))


def catalog_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = NAMESPACE,
    tables: Collection[str] = PUBLISHED_TABLES,
) -> DataFrame:
    """Publish the cleaned and summary tables to the catalog and return control totals read back from it."""
    views = {name: f"gridpanel_{name}" for name in RAW_TABLES}
    for name in {
        source for table in tables for source in TABLE_DEPENDENCIES.get(table, ())
    } & views.keys():
        read_input(spark, data_dir, name).createOrReplaceTempView(views[name])
    log.info(
        "Rows written: %s",
        publish_tables(Warehouse(spark, output_dir), views, namespace, tables),
    )
    return compute_control_totals(spark, namespace, tables)

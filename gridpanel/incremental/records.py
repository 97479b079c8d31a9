"""Maintain the latest version of every price or generation record.

The table stores the latest version per key, ordered only by the version's own columns. A merge therefore
takes a maximum and is idempotent: deliveries can be reordered, rebatched or replayed. A withdrawal is a
version with a null value. It stays in the table as a tombstone, hidden from readers, so that an older,
late-arriving update cannot restore the value.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridpanel.concurrency import run_concurrently
from gridpanel.functions.parsing import evaluate_once, parse_decimal, parse_period
from gridpanel.incremental.quarantine import quarantine
from gridpanel.operators.reshape import latest_per_key
from gridpanel.plans.clean import clean_records, cast_records
from gridpanel.schemas import PRICES, MonthlyFeed
from gridpanel.sources.inputs import read_input
from gridpanel.storage.keyed import KeyedTable, MergeReport, Touched
from gridpanel.storage.tables import Warehouse
from gridpanel.storage.workspace import materialize

log = logging.getLogger(__name__)


def get_version_order_columns(feed: MonthlyFeed) -> tuple[str, ...]:
    """Return the columns that order a key's versions. Raw rows have a null ``update_id``, so updates win ties."""
    return ("ingested_at", "update_id", feed.measure)


def raw_to_versions(raw_df: DataFrame, feed: MonthlyFeed) -> DataFrame:
    """Clean raw rows and convert them to versions, dropping those with an incomplete key or invalid period."""
    valid_df = clean_records(raw_df, feed).dropna(subset=[*feed.key, "year"])
    return _select_version_columns(
        valid_df.withColumn("update_id", F.lit(None).cast("bigint")), feed
    )


def updates_to_versions(updates: DataFrame, feed: MonthlyFeed) -> DataFrame:
    """Convert valid updates to versions. A null measure marks a withdrawal."""
    typed_df = cast_records(
        updates.withColumn("withdrawn", F.col(feed.measure).isNull()), feed
    )
    valid_df = typed_df.dropna(subset=[*feed.key, "year"]).where(
        f"withdrawn OR {feed.measure} IS NOT NULL"
    )
    return _select_version_columns(valid_df, feed)


def get_rejected_updates(updates: DataFrame, feed: MonthlyFeed) -> DataFrame:
    """Return the updates that fail validation, unchanged except for an added ``cause`` column."""
    key_missing = " OR ".join(
        f"{name} IS NULL" for name in (feed.place_field, "period", *feed.code_fields)
    )
    parse_failed = (
        F.col(feed.measure).isNotNull()
        & parse_decimal(feed.measure, feed.measure_type).isNull()
    )
    cause = (
        F.when(F.expr(key_missing), "missing_key")
        .when(parse_period("period").isNull(), "invalid_period")
        .when(parse_failed, "unreadable_number")
    )
    return updates.select("*", evaluate_once(cause=cause)).where("cause IS NOT NULL")


def _select_version_columns(df: DataFrame, feed: MonthlyFeed) -> DataFrame:
    return df.select(*feed.key, "year", "month", *get_version_order_columns(feed))


def get_latest_versions(versions: DataFrame, feed: MonthlyFeed) -> DataFrame:
    """Return the latest version for each key, including withdrawals."""
    return latest_per_key(
        versions, (*feed.key, "year", "month"), get_version_order_columns(feed)
    )


def drop_withdrawals(latest_versions: DataFrame, feed: MonthlyFeed) -> DataFrame:
    """Filter withdrawals (tombstones) out of the latest versions."""
    return latest_versions.where(f"{feed.measure} IS NOT NULL")


def read_versions(spark: SparkSession, data_dir: str, feed: MonthlyFeed) -> DataFrame:
    """Read all versions from a feed's raw and updates tables."""
    raw_versions = raw_to_versions(read_input(spark, data_dir, feed.raw_table), feed)
    return raw_versions.unionByName(
        updates_to_versions(read_input(spark, data_dir, feed.updates_table), feed)
    )


class CurrentRecords:
    """Maintains a feed's latest versions in the ``current_prices`` or ``current_generation`` table."""

    def __init__(self, warehouse: Warehouse, feed: MonthlyFeed):
        self.warehouse = warehouse
        self.feed = feed
        self.table = KeyedTable(warehouse, f"current_{feed.name}", feed.key)

    def start(self, raw_df: DataFrame) -> None:
        """Initialize the table from the feed's raw records if it does not exist."""
        self.table.start(
            get_latest_versions(raw_to_versions(raw_df, self.feed), self.feed)
        )

    def read(self) -> DataFrame:
        """Return the current row for each key, excluding withdrawals."""
        active_df = drop_withdrawals(self.table.read(), self.feed)
        return active_df.select(
            *self.feed.key, self.feed.measure, "ingested_at", "update_id"
        )

    def apply(self, updates: DataFrame, months: Touched | None = None) -> MergeReport:
        """Merge a batch of updates and quarantine the rejected ones.

        If given, ``months`` must include every state-month the updates affect. The report's ``rows`` then hold the
        latest versions for those months after the merge. The merge and the report share a single table scan.
        """
        report, _ = run_concurrently(
            self.warehouse.spark,
            lambda: self._merge(updates_to_versions(updates, self.feed), months),
            lambda: quarantine(
                self.warehouse,
                self.feed.updates_table,
                get_rejected_updates(updates, self.feed),
            ),
        )
        log.info("%s: %s", self.table.name, report)
        return report

    def _merge(self, versions: DataFrame, months: Touched | None) -> MergeReport:
        incoming = Touched.of(get_latest_versions(versions, self.feed), self.table.key)
        if not incoming.count:
            return MergeReport(rows=self.table.read_grouped(months) if months else None)
        merged_df = self._against_stored(incoming.rows, months or incoming)
        if months:
            merged_df = materialize(months.confirmed_groups(merged_df))
        observation = Observation()
        changes = merged_df.where("NOT is_stored").observe(
            observation, *MergeReport.aggregates("old_value", self.feed.measure)
        )
        self.table.change(changes.select(*versions.columns))
        return MergeReport(
            **observation.get,
            rows=merged_df.select(*versions.columns) if months else None,
        )

    def _against_stored(self, incoming_df: DataFrame, affected: Touched) -> DataFrame:
        """Return the latest incoming or stored candidate version per key, with ``is_stored`` and ``old_value``."""
        order_cols = get_version_order_columns(self.feed)
        stored_df = self.table.versions(affected).select(
            *incoming_df.columns, F.lit(True).alias("is_stored")
        )
        versions = stored_df.unionByName(
            incoming_df.withColumn("is_stored", F.lit(False))
        ).repartition(*affected.key)
        # A stored version is only ever superseded by a higher one, so the maximum is the current version.
        old_value = F.max(F.when(F.col("is_stored"), F.struct(*order_cols)))[
            self.feed.measure
        ]
        # A stored version takes precedence over an incoming duplicate, so redelivered updates are not rewritten.
        return latest_per_key(
            versions,
            (*self.table.key, "year", "month"),
            order_cols,
            old_value.alias("old_value"),
        )


def upsert_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert ``price_updates`` into ``current_prices`` without a full reload, and return the current prices."""
    prices = CurrentRecords(Warehouse(spark, output_dir), PRICES)
    prices.start(read_input(spark, data_dir, "raw_prices"))
    prices.apply(read_input(spark, data_dir, "price_updates"))
    return prices.read()

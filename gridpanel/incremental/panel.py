"""Incremental version of the daily job: maintain the state-month panel from batches of updates."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridpanel.concurrency import run_concurrently
from gridpanel.functions.dates import with_year_and_month
from gridpanel.incremental.records import (
    CurrentRecords,
    read_versions,
    updates_to_versions,
    get_latest_versions,
)
from gridpanel.incremental.weather import (
    READING_COLUMNS,
    CurrentWeather,
    get_accepted_readings,
    apply_corrections,
    get_latest_corrections,
    get_affected_days,
)
from gridpanel.operators.joins import union_all
from gridpanel.plans.summary import (
    build_panel,
    add_column_comments,
    build_panel_from_unique_records,
)
from gridpanel.plans.weather import (
    aggregate_daily_weather,
    monthly_weather,
    read_readings,
)
from gridpanel.schemas import GENERATION, MEASURES, MONTH_KEY, PRICES
from gridpanel.sources.inputs import read_input
from gridpanel.sources.stored import get_merged_panel
from gridpanel.storage.keyed import MergeReport, Touched
from gridpanel.storage.tables import Warehouse
from gridpanel.storage.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Delivery:
    """A batch of price, generation and weather updates that are applied together."""

    prices: DataFrame
    generation: DataFrame
    weather: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Delivery":
        tables = ("price_updates", "generation_updates", "weather_updates")
        return cls(*(read_input(spark, data_dir, table) for table in tables))

    def months(self) -> Touched:
        """Return the state-months affected by any accepted update."""
        readings = with_year_and_month(get_accepted_readings(self.weather), "date")
        updates = (
            updates_to_versions(self.prices, PRICES),
            updates_to_versions(self.generation, GENERATION),
            readings,
        )
        return Touched.of(
            union_all(df.select(*MONTH_KEY) for df in updates).distinct(), MONTH_KEY
        )


class CurrentPanel:
    """Maintains the ``current_panel`` table and the upstream tables of its three feeds."""

    def __init__(self, warehouse: Warehouse, raw_weather: DataFrame):
        self.warehouse = warehouse
        self.prices = CurrentRecords(warehouse, PRICES)
        self.generation = CurrentRecords(warehouse, GENERATION)
        self.weather = CurrentWeather(warehouse, raw_weather)
        self.table = get_merged_panel(warehouse)

    @classmethod
    def started_from(cls, warehouse: Warehouse, data_dir: str) -> "CurrentPanel":
        """Return the warehouse's panel, initializing it from the raw tables in ``data_dir`` if it does not exist."""
        spark = warehouse.spark
        panel = cls(warehouse, read_input(spark, data_dir, "raw_weather"))
        panel.start(
            read_input(spark, data_dir, "raw_prices"),
            read_input(spark, data_dir, "raw_generation"),
        )
        return panel

    def start(self, raw_prices: DataFrame, raw_generation: DataFrame) -> None:
        """Initialize any missing tables. The panel is written last."""
        if self.table.exists():
            return
        run_concurrently(
            self.warehouse.spark,
            lambda: self.prices.start(raw_prices),
            lambda: self.generation.start(raw_generation),
            self.weather.start,
        )
        self.table.start(
            add_column_comments(
                self._recomputed(self.prices.table.read(), self.generation.table.read())
            )
        )

    def apply(self, delivery: Delivery) -> MergeReport:
        """Merge each feed, then recompute the state-months affected by the delivery.

        The panel is updated in a single step at the end. To recover from an interrupted run, reapply the delivery.
        """
        months = delivery.months()
        prices, generation, _ = run_concurrently(
            self.warehouse.spark,
            lambda: self.prices.apply(delivery.prices, months),
            lambda: self.generation.apply(delivery.generation, months),
            lambda: self.weather.apply(delivery.weather),
        )
        observation = Observation()
        changes = find_changed_rows(
            self.table.read_grouped(months),
            self._recomputed(prices.rows, generation.rows, months),
        )
        observed_df = changes.observe(
            observation, *MergeReport.aggregates("old", "new")
        )
        self.table.change(
            observed_df.select(*MONTH_KEY, "new.*", F.isnull("new").alias("deleted"))
        )
        report = MergeReport(**observation.get)
        log.info("%s: %s", self.table.name, report)
        return report

    def _recomputed(
        self, prices: DataFrame, generation: DataFrame, months: Touched | None = None
    ) -> DataFrame:
        monthly = self.weather.monthly
        return build_panel_from_unique_records(
            prices,
            monthly.read_grouped(months) if months else monthly.read(),
            generation,
        )


def find_changed_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the state-months that differ, with their measures in ``old`` and ``new`` structs (null if absent)."""
    old_measures = old_df.select(*MONTH_KEY, F.struct(*MEASURES).alias("old"))
    new_measures = new_df.select(*MONTH_KEY, F.struct(*MEASURES).alias("new"))
    return old_measures.join(new_measures, list(MONTH_KEY), "full").where(
        "NOT (old <=> new)"
    )


def find_changed_values(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per state, month and measure that differs between two panels."""
    struct_exprs = ", ".join(
        f"named_struct('measure', '{name}', "
        f"'old_value', cast(old.{name} AS decimal(25,3)), 'new_value', cast(new.{name} AS decimal(25,3)))"
        for name in MEASURES
    )
    unpivoted_df = find_changed_rows(old_df, new_df).selectExpr(
        *MONTH_KEY,
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS row_change",
        f"inline(array({struct_exprs}))",
    )
    changes = unpivoted_df.where("NOT (old_value <=> new_value)")
    return changes.select(*MONTH_KEY, "measure", "row_change", "old_value", "new_value")


def incremental_summary_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply updates from all three feeds to ``current_panel`` without a full rebuild, and return the panel."""
    panel = CurrentPanel.started_from(Warehouse(spark, output_dir), data_dir)
    panel.apply(Delivery.read(spark, data_dir))
    return panel.table.read()


def summary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel values that the updates would insert, update or delete. Dry run: no table is written."""
    delivery = Delivery.read(spark, data_dir)
    accepted_df = get_accepted_readings(delivery.weather)
    months, days = run_concurrently(
        spark, delivery.months, lambda: get_affected_days(accepted_df)
    )
    all_readings = with_year_and_month(
        read_readings(spark, data_dir).select(*READING_COLUMNS), "date"
    )
    # Scan the raw tables once and build both panels from the affected months' rows. Any unaffected month
    # that passes the candidate filter is identical in both panels.
    sources = (
        read_versions(spark, data_dir, PRICES),
        read_versions(spark, data_dir, GENERATION),
        all_readings,
    )
    prices, generation, readings = run_concurrently(
        spark, *(partial(materialize, months.candidates(df)) for df in sources)
    )
    # Only readings from the affected days are shuffled for the join with the corrections.
    corrected_readings = apply_corrections(
        days.candidates(readings), get_latest_corrections(accepted_df)
    )
    current_readings = (
        days.non_candidates(readings)
        .select(*READING_COLUMNS)
        .unionByName(corrected_readings)
    )
    is_raw = "update_id IS NULL"
    old_df = build_panel(
        prices.where(is_raw),
        monthly_weather(aggregate_daily_weather(readings)),
        generation.where(is_raw),
    )
    new_df = build_panel_from_unique_records(
        get_latest_versions(prices, PRICES),
        monthly_weather(aggregate_daily_weather(current_readings)),
        get_latest_versions(generation, GENERATION),
    )
    return find_changed_values(old_df, new_df)

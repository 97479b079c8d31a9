"""Run the same queries before and after a merge, reading only from the stored panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.statistics import exact_mean, pair_count, pearson
from gridpanel.incremental.panel import CurrentPanel, Delivery
from gridpanel.plans.summary import read_panel
from gridpanel.storage.tables import Warehouse
from gridpanel.storage.workspace import materialize

_CORRELATION_COLUMNS = ("avg_temp_f", "price_residential")


def yearly_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price and the correlation of temperature with residential price per state and year.

    Rows with a null ``state`` hold the yearly rollup across all states.
    """
    panel_df = read_panel(spark, data_dir, "price", *_CORRELATION_COLUMNS)
    return panel_df.groupingSets([["state", "year"], ["year"]], "state", "year").agg(
        F.count("*").alias("months"),
        exact_mean("price").alias("avg_price"),
        pair_count(*_CORRELATION_COLUMNS).alias("pairs"),
        pearson(*_CORRELATION_COLUMNS).alias("correlation_coefficient"),
    )


def answers_from_stored_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Query ``current_panel`` before and after merging in the updates from all feeds."""
    warehouse = Warehouse(spark, output_dir)

    def compute_answers(stage: str) -> DataFrame:
        return yearly_answers(spark, warehouse.root).select(
            F.lit(stage).alias("stage"), "*"
        )

    panel = CurrentPanel.started_from(warehouse, data_dir)
    before_df = materialize(compute_answers("before"))
    panel.apply(Delivery.read(spark, data_dir))
    return before_df.unionByName(compute_answers("after"))

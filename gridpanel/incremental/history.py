"""Price revision history and point-in-time queries, which a table overwritten daily cannot provide."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.statistics import exact_mean
from gridpanel.incremental.records import read_versions, get_version_order_columns
from gridpanel.operators.ordered import OrderedRows
from gridpanel.operators.reshape import latest_per_key
from gridpanel.schemas import OVERALL_PRICE_SECTOR, PRICES
from gridpanel.storage.tables import Warehouse

DEFAULT_CUTOFFS = (
    date(2026, 7, 2),
    date(2026, 8, 1),
    date(2026, 9, 1),
    date(2026, 10, 1),
)


def build_price_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and validity interval; ``valid_to`` is null for current rows.

    An unchanged price does not open a new interval. A withdrawal closes an interval without opening another.
    """
    deduped = latest_per_key(
        versions.drop("year", "month"),
        (*PRICES.key, "ingested_at"),
        ("update_id", "price"),
    )
    changes = (
        OrderedRows.of(deduped, PRICES.key, "ingested_at")
        .running(before={"previous": ("max", "struct(ingested_at, price)")})
        .where("NOT (price <=> previous.price)")
        .running(
            before={"earlier_stretches": ("sum", "IF(price IS NULL, 0, 1)")},
            after={"valid_to": ("min", "ingested_at")},
        )
    )
    return changes.rows.where("price IS NOT NULL").selectExpr(
        *PRICES.key,
        "cast(earlier_stretches + 1 AS int) AS revision",
        "price",
        "ingested_at AS valid_from",
        "valid_to",
    )


def mean_prices_as_of(versions: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute the mean overall price per state and year from data ingested before 00:00 on each cutoff date."""
    order_cols = ", ".join(get_version_order_columns(PRICES))
    # Use one aggregate per cutoff to avoid duplicating every version for each cutoff.
    as_of_exprs = ", ".join(
        f"named_struct('as_of', DATE '{cutoff}', "
        f"'price', max_by(price, struct({order_cols})) FILTER (WHERE ingested_at < TIMESTAMP_NTZ '{cutoff}'))"
        for cutoff in sorted(set(cutoffs))
    )
    return (
        versions.where(F.col("sectorid") == OVERALL_PRICE_SECTOR)
        .groupBy("state", "year", "month")
        .agg(F.expr(f"array({as_of_exprs}) AS known"))
        .select("state", "year", F.inline("known"))
        .where("price IS NOT NULL")
        .groupBy("as_of", "state", "year")
        .agg(F.count("*").alias("months"), exact_mean("price").alias("avg_price"))
    )


def summarize_price_revisions(history: DataFrame) -> DataFrame:
    """Count the revised and withdrawn prices per period and summarize the size of the revisions."""
    prices = history.groupBy(*PRICES.key).agg(
        F.expr("max(IF(revision = 1, price, NULL)) AS first_price"),
        F.expr("max(IF(valid_to IS NULL, price, NULL)) AS price"),
    )
    return (
        prices.withColumn("change", F.expr("nullif(price - first_price, 0)"))
        .groupBy("period")
        .agg(
            F.count("*").alias("prices"),
            F.count("change").alias("revised"),
            F.expr("count_if(price IS NULL) AS withdrawn"),
            exact_mean("change").alias("avg_change"),
            F.expr("max(abs(change)) AS largest_change"),
        )
    )


def price_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``price_history`` with every price revision and its validity interval."""
    history = build_price_history(read_versions(spark, data_dir, PRICES))
    return Warehouse(spark, output_dir).store("price_history", history)


def mean_price_as_known(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Return yearly mean prices per state as of each cutoff date, to reproduce historical results."""
    return mean_prices_as_of(read_versions(spark, data_dir, PRICES), cutoffs)


def price_revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each month's prices changed since first reported, to gauge the reliability of new prices."""
    return summarize_price_revisions(
        build_price_history(read_versions(spark, data_dir, PRICES))
    )

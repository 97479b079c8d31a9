"""Gapless row numbers within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpanel.operators.joins import broadcast_if_small
from gridpanel.storage.workspace import materialize, measure


def ranked(
    df: DataFrame, order_by: Sequence[Column], group_by: Column | None = None
) -> tuple[DataFrame, int]:
    """Return each input ``row`` as a struct with its ``group`` and zero-based ``rank``, plus the total row count.

    A window function would sort each group in a single task. Instead, range partitioning spreads groups, and even
    tied rows, across partitions. Each partition's offset comes from a table with one row per group and partition.
    Ties in ``order_by`` keep their input order. Generated ids are materialized before use, so retries are consistent.
    """
    keyed_df = df.select(
        F.struct("*").alias("row"),
        (F.lit(0) if group_by is None else group_by).alias("group"),
        F.struct(*order_by).alias("order"),
        F.monotonically_increasing_id().alias("arrival"),
    )
    materialized_df, stats = measure(keyed_df)
    sort_key = ("group", "order", "arrival")
    sorted_df = materialized_df.repartitionByRange(*sort_key).sortWithinPartitions(
        *sort_key
    )
    position_cols = F.spark_partition_id().alias(
        "block"
    ), F.monotonically_increasing_id().alias("at")
    indexed_df = materialize(sorted_df.select("row", "group", *position_cols))
    spans = indexed_df.groupBy("group", "block").agg(
        F.min("at").alias("first"), F.count("*").alias("size")
    )
    preceding_rows = F.sum("size").over(
        Window.partitionBy("group").orderBy("block")
    ) - F.col("size")
    offsets, offset_stats = measure(
        spans.select("group", "block", (preceding_rows - F.col("first")).alias("shift"))
    )
    joined_df = indexed_df.join(
        broadcast_if_small(offsets, offset_stats["rows"]), ["group", "block"]
    )
    return (
        joined_df.select("row", "group", (F.col("at") + F.col("shift")).alias("rank")),
        stats["rows"],
    )

"""Aggregations that reshape long-format tables. Each uses partial aggregation and a single shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_columns(
    agg_sql: str, pivot_col: str, aliases: Mapping[str, str]
) -> list[Column]:
    """Build one conditional aggregate per pivot value, named by ``aliases``; null where the value is absent.

    Unlike ``pivot``, this needs no second shuffle and can run in the same pass as other aggregates.
    """
    return [
        F.expr(f"{agg_sql} FILTER (WHERE {pivot_col} = '{value}') AS {name}")
        for value, name in aliases.items()
    ]


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``order`` values. Nulls sort lowest.

    ``extra_aggs`` are additional aggregates computed over all rows for the key.
    """
    value_cols = [name for name in df.columns if name not in key and name not in order]
    latest_df = df.groupBy(*key).agg(
        F.max(F.struct(*order, *value_cols)).alias("_winner"), *extra_aggs
    )
    return latest_df.select("*", "_winner.*").drop("_winner")


def repartition_small_scan(df: DataFrame, unique_col: str) -> DataFrame:
    """Evenly repartition a scan that has no more partitions than cores, before expensive per-row work.

    Larger inputs already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, unique_col)

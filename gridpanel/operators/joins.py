"""Join helpers that handle skewed keys and scale to large inputs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key sets of up to this many rows (tens of megabytes) are broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(keys_df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if its row count is within the limit; otherwise hint a sort-merge join."""
    return (
        F.broadcast(keys_df)
        if row_count <= BROADCAST_ROW_LIMIT
        else keys_df.hint("merge")
    )


def attach(rows: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the columns of ``lookup`` to ``rows`` with a null-safe left join. ``lookup`` must be unique on ``key``."""
    return _skew_aware_join(rows, lookup, key, "left")


def matched(rows: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``rows`` with a match in ``lookup`` (null-safe semi join). ``lookup`` must be unique on ``key``."""
    return _skew_aware_join(rows, lookup.select(*key), key, "left_semi")


def unmatched(rows: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``rows`` with no match in ``lookup`` (null-safe anti join). ``lookup`` must be unique on ``key``."""
    return _skew_aware_join(rows, lookup.select(*key), key, "left_anti")


def _skew_aware_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split a skewed key of ``rows`` across tasks.

    AQE does this only when both sides come directly from a shuffle, which is not the case if the lookup was just
    aggregated on the join key. A null-safe condition forces a separate shuffle of the lookup.
    """
    renamed_df = lookup.withColumnsRenamed({name: f"_lookup_{name}" for name in key})
    join_condition = F.expr(" AND ".join(f"{name} <=> _lookup_{name}" for name in key))
    return rows.join(renamed_df, join_condition, how).drop(
        *(f"_lookup_{name}" for name in key)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

"""Find runs of consecutive calendar days (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_date_ranges(
    df: DataFrame, keys: Sequence[str], start: str, end: str, *aggregates: Column
) -> DataFrame:
    """Merge overlapping or adjacent date ranges within each group of ``keys``.

    Returns ``first_day``, ``last_day``, ``days`` and the given aggregates for each merged range. For single days,
    pass the same column as ``start`` and ``end``. Pre-aggregate to about one row per group and day, so that the
    number of calendar days bounds the size of each window partition.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = df.withColumn(
        "_opens", F.coalesce(F.datediff(start, prev_max_end) > 1, F.lit(True))
    )
    numbered = flagged.withColumn("_spell", F.count_if("_opens").over(window))
    return (
        numbered.groupBy(*keys, "_spell")
        .agg(
            F.min(start).alias("first_day"),
            F.max(end).alias("last_day"),
            F.expr(f"datediff(max({end}), min({start})) + 1 AS days"),
            *aggregates,
        )
        .drop("_spell")
    )

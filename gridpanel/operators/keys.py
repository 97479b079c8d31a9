"""Key uniqueness checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """Raised when a key that should be unique occurs in multiple rows."""


def repeated_keys(df: DataFrame, key: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Return the duplicate keys with their ``row_count`` and the aggregates in ``extra_aggs``."""
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("row_count"), *extra_aggs)
        .where("row_count > 1")
    )


def require_unique(df: DataFrame, key: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` with an example duplicate if ``key`` is not unique."""
    if duplicate := repeated_keys(df, key).first():
        raise DuplicateKeyError(f"Key occurs more than once: {duplicate.asDict()}")

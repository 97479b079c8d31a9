"""Month arithmetic and run timestamps."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def to_naive_utc(value: date | None = None) -> datetime:
    """Convert ``value`` (default: now) to naive UTC. Dates become midnight, and naive inputs are assumed to be UTC."""
    timestamp = (
        datetime.fromisoformat(value.isoformat()) if value else datetime.now(UTC)
    )
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp`` (default: now) as a ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(timestamp).isoformat(sep=' ')}'")


def with_year_and_month(df: DataFrame, date_column: str) -> DataFrame:
    """Add the ``year`` and ``month`` of a date column."""
    return df.withColumns({"year": F.year(date_column), "month": F.month(date_column)})


def with_month_number(df: DataFrame) -> DataFrame:
    """Add ``month_number``, a sequential calendar month index derived from ``year`` and ``month``."""
    return df.withColumn("month_number", F.expr("year * 12 + month - 1"))


def month_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-state range window with offsets in calendar months. Missing months do not extend the frame.

    The panel has one row per state and month, so partition size is bounded by the number of months.
    """
    return (
        Window.partitionBy("state")
        .orderBy("month_number")
        .rangeBetween(start_offset, end_offset)
    )


def batch_time() -> Column:
    """Return the start time of the query or streaming micro-batch as a UTC ``timestamp_ntz``."""
    return F.expr("convert_timezone(current_timezone(), 'UTC', localtimestamp())")

"""Tables that support upserts and deletes by key without a full rewrite.

The feeds revise a few records in every year each day, so rewriting the partitions that a batch affects would
rewrite everything. A keyed table instead stores a *base* snapshot and a *change log*, which are merged on read::

    <table>/base       the rows as of the last compaction, partitioned by month if they have month columns
    <table>/changes    one part per batch, with the new rows for the keys that it changed
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridpanel.operators.joins import (
    BROADCAST_ROW_LIMIT,
    broadcast_if_small,
    matched,
    unmatched,
)
from gridpanel.operators.sieve import KeyBloomFilter
from gridpanel.storage.tables import TableVersion, Warehouse, month_partition_name
from gridpanel.storage.workspace import measure

# Compact the log once it has this many parts, merging it into the base if it exceeds this fraction of the base's rows.
MAX_LOG_PARTS = 16
MAX_LOG_FRACTION = 0.2


@dataclass(frozen=True)
class MergeReport:
    """Counts of a merge's reader-visible changes, plus the merged ``rows`` if the caller requested them."""

    inserted: int = 0
    changed: int = 0
    deleted: int = 0
    rows: DataFrame | None = field(default=None, compare=False, repr=False)

    @staticmethod
    def aggregates(old_value: str, new_value: str) -> list[Column]:
        """Build the report's count expressions from each key's old and new value. Null means the row is absent."""
        return [
            F.expr(
                f"count_if({old_value} IS NULL AND {new_value} IS NOT NULL) AS inserted"
            ),
            F.expr(f"count_if({old_value} != {new_value}) AS changed"),
            F.expr(
                f"count_if({old_value} IS NOT NULL AND {new_value} IS NULL) AS deleted"
            ),
        ]


@dataclass(frozen=True)
class Touched:
    """The keys affected by a batch: one materialized row per key, with the row count and month partitions.

    The months enable partition pruning. The count determines whether the keys can be broadcast, in which
    case the table is filtered without a shuffle. Larger key sets are broadcast as a fixed-size Bloom filter,
    which removes most unaffected rows before the shuffle.
    """

    rows: DataFrame
    key: Sequence[str]
    count: int
    months: list[str] | None

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> "Touched":
        """Materialize ``df``. If it has ``year`` and ``month`` columns, they must be determined by the key."""
        month_aggs = (
            {"months": F.collect_set(month_partition_name())}
            if _has_month_columns(df)
            else {}
        )
        materialized_df, metrics = measure(df, **month_aggs)
        return cls(materialized_df, key, metrics["rows"], metrics.get("months"))

    def widened(self, key: Sequence[str]) -> "Touched":
        """Project onto a coarser key, recounting only if the existing count exceeds the broadcast limit."""
        keys_df = self.rows.select(*key).distinct()
        count = self.count
        if count > BROADCAST_ROW_LIMIT:
            keys_df, metrics = measure(keys_df)
            count = metrics["rows"]
        return Touched(keys_df, key, count, self.months)

    def among(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the affected keys."""
        return matched(
            df, broadcast_if_small(self.rows.select(*self.key), self.count), self.key
        )

    @property
    def is_small(self) -> bool:
        """Whether the keys fit within the broadcast limit, which makes ``candidates`` exact."""
        return self.count <= BROADCAST_ROW_LIMIT

    def candidates(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` to the affected keys without a shuffle. Any false-positive key also keeps all its rows."""
        return self.among(df) if self.is_small else self._sieve.passed(df)

    def confirmed(self, candidates_df: DataFrame) -> DataFrame:
        """Remove false positives from the candidates, or from rows derived from them per key."""
        return candidates_df if self.is_small else self.among(candidates_df)

    def confirmed_groups(self, grouped_df: DataFrame) -> DataFrame:
        """Like ``confirmed``, for candidates partitioned by a non-null key. Preserves their partitioning."""
        if self.is_small:
            return grouped_df
        # Spark would push a semi join below the shuffle, adding a second shuffle.
        return grouped_df.join(
            self.rows.select(*self.key).hint("merge"), list(self.key)
        ).select(*grouped_df.columns)

    def non_candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``candidates`` excludes, also without a shuffle."""
        if self.is_small:
            return unmatched(df, F.broadcast(self.rows), self.key)
        return self._sieve.held_back(df)

    @cached_property
    def _sieve(self) -> KeyBloomFilter:
        return KeyBloomFilter(self.rows, self.key, BROADCAST_ROW_LIMIT)


class KeyedTable:
    """A table whose rows are upserted or deleted by a non-null key. A key may have multiple rows."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key: Sequence[str],
        most_log_parts: int = MAX_LOG_PARTS,
    ):
        self.name = name
        self.key = list(key)
        self._base = warehouse.table(f"{name}/base")
        self._log = warehouse.table(f"{name}/changes")
        self._most_log_parts = most_log_parts

    def exists(self) -> bool:
        return self._base.exists()

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        self._base.create(schema)

    def start(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` if it does not exist."""
        if not self.exists():
            self._replace_base(df)

    def read(self, affected: Touched | None = None) -> DataFrame:
        """Read a snapshot of the current rows, optionally filtered to the affected keys."""

        def filter_keys(df: DataFrame) -> DataFrame:
            return affected.confirmed(affected.candidates(df)) if affected else df

        log_version = self._pinned_log()
        base = filter_keys(
            self._base.read_months(affected.months if affected else None)
        )
        if not log_version:
            return base
        log = filter_keys(self._log.read(version=log_version))
        upserts = (self._newest(log) if len(log_version.parts) > 1 else log).where(
            "NOT deleted"
        )
        return (
            base.join(log, self.key, "left_anti")
            .select(*base.columns)
            .unionByName(upserts.select(*base.columns))
        )

    def versions(self, affected: Touched) -> DataFrame:
        """Read the candidate rows for the affected keys, including superseded versions, without a shuffle.

        Intended for merges that already deduplicate by key. Adds ``deleted`` and ``change_number`` (0 in the base).
        """
        log_version = self._pinned_log()
        df = self._base.read_months(affected.months).withColumns(
            {"deleted": F.lit(False), "change_number": F.lit(0)}
        )
        if log_version:
            df = df.unionByName(self._log.read(version=log_version).select(*df.columns))
        return affected.candidates(df)

    def read_grouped(self, affected: Touched) -> DataFrame:
        """Like ``read``, but partitioned by the affected keys, which must be non-null and have few rows each.

        Downstream aggregations and joins on those keys reuse the single shuffle that merges the log with the base.
        """
        latest_df = self._newest(
            self.versions(affected).repartition(*affected.key), within=affected.key
        )
        return affected.confirmed_groups(
            latest_df.where("NOT deleted").drop("deleted", "change_number")
        )

    def change(self, df: DataFrame, run_id: str | None = None) -> None:
        """Atomically upsert ``df``, replacing all existing rows for its keys.

        A row whose optional ``deleted`` column is true is a tombstone that deletes its key.
        """
        if self._log_parts() >= self._most_log_parts:
            self.compact()
        change_number = self._log.next_number()
        changes_df = (
            df if "deleted" in df.columns else df.withColumn("deleted", F.lit(False))
        )
        self._log.append(
            changes_df.withColumn("change_number", F.lit(change_number)),
            str(change_number),
            run_id,
        )

    def absent(self, incoming: Touched) -> DataFrame:
        """Return the incoming rows whose key is not in the table."""
        return unmatched(incoming.rows, self.read(incoming), self.key)

    def written_at(self) -> int:
        """Return the last modification time in epoch milliseconds, or 0 if the table does not exist."""
        return max(self._base.written_at(), self._log.written_at())

    def last_changed_by(self, run_id: str) -> bool:
        return self._log.last_written_by(run_id)

    def compact(self, max_log_fraction: float = MAX_LOG_FRACTION) -> None:
        """Compact the log into one part, or into the base if the log is large. Query results are unchanged.

        A fraction of 0 always empties the log, after which a read is a plain scan.
        """
        if not self._log_parts():
            return
        log = self._log.read()
        run_id = self._log.version().run_id
        if log.count() > max_log_fraction * self._base.version().rows_written:
            self._replace_base(self.read())
            log = log.limit(0)
        self._log.replace(self._newest(log), run_id=run_id)

    def _replace_base(self, df: DataFrame) -> None:
        self._base.replace(df, by_month=self.key if _has_month_columns(df) else ())

    def _log_parts(self) -> int:
        return len(self._log.version().parts) if self._log.exists() else 0

    def _pinned_log(self) -> TableVersion | None:
        """Return the current log version, or None if the log is empty.

        Call this before reading the base: reapplying a log that has since been compacted into the base is a no-op.
        """
        return (
            log_version
            if self._log.exists() and (log_version := self._log.version()).parts
            else None
        )

    def _newest(self, log: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """Return the rows of each key's latest change. The ``within`` columns must be determined by the key."""
        rank = F.rank().over(
            Window.partitionBy(*dict.fromkeys([*within, *self.key])).orderBy(
                F.desc("change_number")
            )
        )
        return log.withColumn("_age", rank).where("_age = 1").drop("_age")


def _has_month_columns(df: DataFrame) -> bool:
    return {"year", "month"} <= set(df.columns)

"""Versioned tables with atomic commits.

Overwriting Parquet in place deletes the old rows before the new ones exist. Instead, Spark writes to a new
directory, and a small version file, created last, commits the write::

    <table>/data/<write id>/...       written by Spark, never modified or deleted
    <table>/versions/00000001.json    the schema and the directories that make up the table

A table consists of named parts, such as yearly partitions, so a change rewrites only the affected parts.
Each table supports a single writer at a time.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridpanel.storage.files import FileSystemClient
from gridpanel.storage.workspace import (
    to_struct_type,
    new_scratch_path,
    create_empty_df,
    with_session_settings,
)

log = logging.getLogger(__name__)

_PART_COLUMN = "part"
# Each task keeps up to ten years of monthly files open, with small buffers. Beyond that, Spark falls back to sorting.
_MONTHLY_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "120",
    "parquet.block.size": str(4 << 20),
}


def month_partition_name() -> Column:
    """Return the partition name for a row's ``year`` and ``month``, such as 202307."""
    return F.expr("string(year * 100 + month)")


class TableNotFoundError(LookupError):
    """The table has no committed version."""


class EmptyTableError(ValueError):
    """A write would have overwritten a table with an empty result."""


class SchemaChangeError(ValueError):
    """A write would have changed an enforced schema."""


@dataclass(frozen=True)
class TableVersion:
    """Table metadata after one write. ``parts`` maps part names to directories relative to the table path."""

    number: int
    schema: dict
    parts: dict[str, str]
    by_year: bool = False
    rows_written: int = 0
    run_id: str | None = None
    by_month: bool = False


class Table:
    """A versioned warehouse table, stored in its own directory."""

    def __init__(self, warehouse: "Warehouse", name: str):
        self.spark = warehouse.spark
        self.name = name
        self.path = f"{warehouse.root}/{name}"
        self._format = warehouse.file_format
        self._files = warehouse.files
        self._listed: dict[str, DataFrame] = {}

    def exists(self) -> bool:
        return self._files.exists(self._version_file(1))

    def next_number(self) -> int:
        """Return the version number of the next commit, starting at 1."""
        # Version numbers are contiguous, so an exponential search finds the last one without listing them all.
        upper = 1
        while self._files.exists(self._version_file(upper)):
            upper *= 2
        return bisect_left(
            range(upper),
            True,
            upper // 2 + 1,
            key=lambda number: not self._files.exists(self._version_file(number)),
        )

    def written_at(self) -> int:
        """Return the latest commit time in epoch milliseconds, or 0 if there are no commits."""
        latest = self.next_number() - 1
        return latest and self._files.modified_at(self._version_file(latest))

    def version(self, number: int | None = None) -> TableVersion:
        """Load the given version's metadata, defaulting to the latest."""
        path = self._version_file(number or self.next_number() - 1)
        if not self._files.exists(path):
            raise TableNotFoundError(
                f"Table {self.name} has no such finished write: {path}"
            )
        return TableVersion(**json.loads(self._files.read_text(path)))

    def history(self) -> list[TableVersion]:
        """Return all committed versions, oldest first."""
        return [self.version(number) for number in range(1, self.next_number())]

    def last_written_by(self, run_id: str) -> bool:
        return self.exists() and self.version().run_id == run_id

    def read(
        self, years: Iterable[int] | None = None, version: TableVersion | None = None
    ) -> DataFrame:
        """Read a snapshot of the latest or a given version, optionally limited to the given years."""
        snapshot = version or self.version()
        parts = snapshot.parts
        if years is not None:
            self._require_years(snapshot)
            parts = {name: parts[name] for name in map(str, years) if name in parts}
        schema = StructType.fromJson(snapshot.schema)
        if not parts:
            return create_empty_df(self.spark, schema)
        if snapshot.by_month:
            return self._all_months(snapshot).drop(_PART_COLUMN)
        paths = [f"{self.path}/{part_dir}" for part_dir in parts.values()]
        return self.spark.read.schema(schema).format(self._format).load(paths)

    def read_months(self, months: Iterable[str] | None) -> DataFrame:
        """Read the table, pruning to the given ``month_partition_name`` values only if it is partitioned by month."""
        snapshot = self.version()
        if months is None or not (snapshot.by_month and snapshot.parts):
            return self.read(version=snapshot)
        return (
            self._all_months(snapshot)
            .where(F.col(_PART_COLUMN).isin(list(months)))
            .drop(_PART_COLUMN)
        )

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.publish(TableVersion(1, to_struct_type(schema).jsonValue(), {}))

    def stage(
        self,
        rows: DataFrame,
        *,
        by_year: bool = False,
        by_month: Sequence[str] = (),
        gather: bool = True,
        keep_schema: bool = False,
        allow_empty: bool = True,
        run_id: str | None = None,
    ) -> TableVersion:
        """Write the data files for a full overwrite, which is invisible to readers until it is published.

        ``by_year`` partitions by year. ``by_month`` partitions by month and sorts each file by the given
        columns. With ``gather=False`` the rows are neither shuffled nor sorted: each task writes one file per month
        in its data. ``run_id`` is recorded so that a restarted run can identify its own commits.
        """
        if keep_schema and self.exists():
            self._require_same_schema(rows.schema)
        number = self.next_number()
        data_dir = f"data/{uuid.uuid4().hex}"
        observation = Observation()
        output_df = rows.withColumn(_PART_COLUMN, F.col("year")) if by_year else rows
        if by_month and gather:
            # Rebalancing splits large months across tasks and avoids writing many small files for small months.
            rebalanced_df = rows.withColumn(_PART_COLUMN, month_partition_name()).hint(
                "rebalance", _PART_COLUMN
            )
            output_df = rebalanced_df.sortWithinPartitions(_PART_COLUMN, *by_month)
        elif by_month:
            output_df = with_session_settings(
                rows.withColumn(_PART_COLUMN, month_partition_name()),
                _MONTHLY_WRITER_SETTINGS,
            )
        writer = output_df.observe(
            observation, F.count("*").alias("rows")
        ).write.format(self._format)
        writer.save(
            f"{self.path}/{data_dir}",
            partitionBy=_PART_COLUMN if by_year or by_month else None,
        )
        row_count = observation.get["rows"]
        if not row_count and not allow_empty:
            raise EmptyTableError(
                f"Refusing to replace table {self.name} with no rows."
            )
        parts = (
            self._part_folders(data_dir)
            if by_year or by_month or not row_count
            else {"all": data_dir}
        )
        return TableVersion(
            number,
            rows.schema.jsonValue(),
            parts,
            by_year,
            row_count,
            run_id,
            bool(by_month),
        )

    def publish(self, version: TableVersion) -> int:
        """Commit a staged version and return the number of rows written."""
        self._files.create_text(
            self._version_file(version.number), json.dumps(asdict(version)), self.path
        )
        log.info(
            "%s: wrote %d rows as version %d",
            self.name,
            version.rows_written,
            version.number,
        )
        return version.rows_written

    def replace(self, rows: DataFrame, **options) -> int:
        """Overwrite the table and return the number of rows written. See ``stage`` for the options."""
        return self.publish(self.stage(rows, **options))

    def replace_years(self, rows: DataFrame, years: Iterable[int]) -> int:
        """Overwrite the given year partitions with ``rows``, leaving the other partitions unchanged."""
        target_years = set(map(str, years))
        snapshot = self.version()
        self._require_years(snapshot)
        staged = self.stage(rows, by_year=True)
        if unexpected_years := staged.parts.keys() - target_years:
            raise ValueError(
                f"Rows of {sorted(unexpected_years)} lie outside the years being replaced."
            )
        retained = {
            name: part_dir
            for name, part_dir in snapshot.parts.items()
            if name not in target_years
        }
        return self.publish(
            replace(staged, number=snapshot.number + 1, parts=retained | staged.parts)
        )

    def append(self, rows: DataFrame, part: str, run_id: str | None = None) -> int:
        """Append the rows as a named part. Reusing a name overwrites that part, so retries are idempotent."""
        staged = self.stage(rows, run_id=run_id)
        previous_parts = (
            self.version(staged.number - 1).parts if staged.number > 1 else {}
        )
        retained = {
            name: part_dir for name, part_dir in previous_parts.items() if name != part
        }
        return self.publish(
            replace(
                staged,
                parts=retained | {part: part_dir for part_dir in staged.parts.values()},
            )
        )

    def export(self, qualified_name: str) -> None:
        """Register the latest version in the session catalog, with its schema and column comments.

        No data is copied unless the version spans multiple writes, in which case it is first rewritten as one.
        """
        snapshot = self.version()
        write_ids = {part_dir.split("/")[1] for part_dir in snapshot.parts.values()}
        if len(write_ids) > 1:
            self.replace(self.read(), by_year=snapshot.by_year, run_id=snapshot.run_id)
            return self.export(qualified_name)
        location = (
            f"{self.path}/data/{write_ids.pop()}"
            if write_ids
            else f"{self.path}/no-rows"
        )
        self._files.make_folder(location)
        if self.spark.catalog.tableExists(qualified_name):
            # Dropping a managed table deletes its directory, so point the catalog entry at a new, empty one first.
            empty_dir = f"{self.path}/data/{uuid.uuid4().hex}"
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(?) SET LOCATION {folder}",
                [qualified_name],
                folder=empty_dir,
            )
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [qualified_name])
        schema = StructType.fromJson(snapshot.schema).toNullable()
        self.spark.catalog.createTable(
            qualified_name, location, self._format, schema, recursiveFileLookup="true"
        )

    def unused_folders(self) -> list[str]:
        """List the data directories not referenced by the latest version: old versions and uncommitted writes.

        Nothing is deleted here. A retention job can delete them while no job is using the table.
        """
        used = {part_dir.split("/")[1] for part_dir in self.version().parts.values()}
        return sorted(
            f"{self.path}/data/{name}"
            for name in self._files.names(f"{self.path}/data")
            if name not in used
        )

    def _all_months(self, snapshot: TableVersion) -> DataFrame:
        """Read all month partitions with the partition column. Files are immutable, so the listing is cached."""
        (write_id,) = {part_dir.split("/")[1] for part_dir in snapshot.parts.values()}
        if (df := self._listed.get(write_id)) is None:
            schema = StructType.fromJson(snapshot.schema).add(_PART_COLUMN, "string")
            df = (
                self.spark.read.schema(schema)
                .format(self._format)
                .load(f"{self.path}/data/{write_id}")
            )
            self._listed = {write_id: df}
        return df

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:08d}.json"

    def _part_folders(self, data_dir: str) -> dict[str, str]:
        prefix = f"{_PART_COLUMN}="
        names = self._files.names(f"{self.path}/{data_dir}")
        return {
            name.removeprefix(prefix): f"{data_dir}/{name}"
            for name in names
            if name.startswith(prefix)
        }

    def _require_years(self, snapshot: TableVersion) -> None:
        if not snapshot.by_year:
            raise ValueError(f"Table {self.name} is not stored by year.")

    def _require_same_schema(self, schema: StructType) -> None:
        current_schema = StructType.fromJson(self.version().schema)
        if current_schema.simpleString() != schema.simpleString():
            raise SchemaChangeError(
                f"Table {self.name} is {current_schema.simpleString()}; refusing to write {schema.simpleString()}."
            )


class Warehouse:
    """A directory of tables. ``root`` defaults to a new path in the shared checkpoint directory."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, file_format: str = "parquet"
    ):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")
        self.file_format = file_format
        self.files = FileSystemClient(spark, self.root)

    def table(self, name: str) -> Table:
        return Table(self, name)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store(self, name: str, rows: DataFrame, **options) -> DataFrame:
        """Overwrite a table and read back the committed version."""
        table = self.table(name)
        version = table.stage(rows, **options)
        table.publish(version)
        return table.read(version=version)

    def export(self, namespace: str, *names: str) -> None:
        """Make the tables' latest versions available to ``spark.table`` and SQL, as ``namespace.name``."""
        self.spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", [namespace])
        for name in names:
            self.table(name).export(f"{namespace}.{name}")

"""Read landing directories as streams and run a job's queries with checkpointing."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridpanel.schemas import INPUT_SCHEMAS
from gridpanel.storage.tables import Warehouse
from gridpanel.storage.workspace import create_empty_df


def read_landing_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories, using the input table's schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``update_id``, regardless of how late a duplicate arrives.

    Spark shuffles all rows with an ID to the task that holds its state, so duplicates are first dropped map-side.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(batch["update_id"].unique(), batch["update_id"])
            )

    return updates.mapInArrow(deduplicate_batches, updates.schema).dropDuplicates(
        ["update_id"]
    )


@dataclass(frozen=True)
class StreamJob:
    """Streaming queries that are ready to start, with a function that reads their output.

    Checkpoints are stored in the warehouse, so a job rebuilt on the same warehouse resumes where it stopped.
    """

    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]

    def follow(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start the queries with the given processing-time trigger interval. They run until stopped."""
        return [
            writer.trigger(processingTime=interval).start() for writer in self.writers
        ]

    def drain(self) -> DataFrame:
        """Process all available input, stop the queries and return the output."""
        queries = []
        try:
            for writer in self.writers:
                queries.append(writer.trigger(availableNow=True).start())
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def beside(self, other: "StreamJob") -> "StreamJob":
        """Return a job that runs both jobs' queries and reads this job's output."""
        return StreamJob([*self.writers, *other.writers], self.read)


def create_append_job(df: DataFrame, warehouse: Warehouse, name: str) -> StreamJob:
    """Append a stream to a Parquet table. Spark's file sink writes each micro-batch exactly once."""
    spark = warehouse.spark
    path = f"{warehouse.root}/{name}"

    def read_output() -> DataFrame:
        output_exists = warehouse.files.exists(path)
        return (
            spark.read.schema(df.schema).parquet(path)
            if output_exists
            else create_empty_df(spark, df.schema)
        )

    return StreamJob(
        [
            _checkpointed_writer(df, warehouse, name)
            .format("parquet")
            .option("path", path)
        ],
        read_output,
    )


def create_foreach_batch_job(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, str], object],
    read_output: Callable[[], DataFrame],
    output_mode: str = "append",
) -> StreamJob:
    """Pass each micro-batch and its run ID to ``process_batch``.

    The callback must be idempotent, because a batch may be replayed after a crash.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, f"{name}-{batch_id}")

    return StreamJob(
        [
            _checkpointed_writer(df, warehouse, name)
            .outputMode(output_mode)
            .foreachBatch(run_batch)
        ],
        read_output,
    )


def _checkpointed_writer(
    df: DataFrame, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    return df.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/stream_progress/{name}"
    )

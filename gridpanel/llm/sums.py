"""Sum per-task arrays with a tree aggregation, so that no single node receives them all."""

from collections.abc import Callable
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.llm.batches import Batches, slice_by_bytes, sanitize_text

_VALUES_PER_CHUNK = 16_384
_TASKS_PER_REDUCE_GROUP = 1_000
_CHUNK_SCHEMA = "strip long, lane long, values binary"


def sum_over_texts(
    df: DataFrame,
    update_fn: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple,
    num_maxima: int = 0,
) -> np.ndarray:
    """Aggregate a DataFrame with a ``text`` column into an array of ``shape``, calling ``update_fn`` per batch slice.

    Each task splits its partial sum into chunks. Two shuffles merge the chunks, first in groups of 1,000 tasks, so
    only the total is collected to the driver. Sums are computed in float64 and returned as float32.
    The last ``num_maxima`` values must be non-negative and are reduced across tasks with max instead of sum.
    """
    size = int(np.prod(shape))

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(size)
        reduce_group = TaskContext.get().partitionId() // _TASKS_PER_REDUCE_GROUP
        for batch in batches:
            for batch_slice in slice_by_bytes(batch["text"]):
                update_fn(total.reshape(shape), batch[batch_slice])
        for start in range(0, size, _VALUES_PER_CHUNK):
            if (values := total[start : start + _VALUES_PER_CHUNK]).any():
                yield _make_chunk_batch(start, reduce_group, values)

    def reduce_chunks(chunks: DataFrame, dtype: type) -> DataFrame:
        sorted_df = chunks.repartition("strip", "lane").sortWithinPartitions(
            "strip", "lane"
        )
        return sorted_df.mapInArrow(
            lambda batches: _merge_chunks(batches, dtype, size - num_maxima),
            _CHUNK_SCHEMA,
        )

    partial_sums = reduce_chunks(
        df.withColumn("text", sanitize_text("text")).mapInArrow(
            sum_partition, _CHUNK_SCHEMA
        ),
        np.float64,
    )
    total = np.zeros(size, np.float32)
    for start, _, values in reduce_chunks(
        partial_sums.withColumn("lane", F.lit(0).cast("long")), np.float32
    ).collect():
        total[start : start + _VALUES_PER_CHUNK] = np.frombuffer(values, np.float32)
    return total.reshape(shape)


def _make_chunk_batch(
    start: int, reduce_group: int, values: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"strip": [start], "lane": [reduce_group], "values": [values.tobytes()]}
    )


def _merge_chunks(batches: Batches, dtype: type, num_sums: int) -> Batches:
    rows = (row for batch in batches for row in zip(*batch.columns))
    for key, group in groupby(rows, lambda row: (row[0].as_py(), row[1].as_py())):
        chunks = (np.frombuffer(values.as_buffer()) for *_, values in group)
        split_idx = max(num_sums - key[0], 0)
        total = next(chunks).copy()
        for values in chunks:
            total[:split_idx] += values[:split_idx]
            total[split_idx:] = np.maximum(total[split_idx:], values[split_idx:])
        yield _make_chunk_batch(*key, total.astype(dtype))

"""Helpers for processing Arrow batches in size-limited slices to bound Python worker memory."""

import gc
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Target bytes of text that a task processes at once. A single longer text is never split.
SLICE_BYTES = 2_000_000

Batches = Iterator[pa.RecordBatch]
TextFunction = Callable[[pa.Array], pa.Array]


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD so that Python can decode the text."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_text_batches(
    text: Column | str, make_transform: Callable[[], TextFunction], result_type: str
) -> Column:
    """Map each text to one result. Each task calls ``make_transform`` once and applies the transform to every slice."""

    @F.arrow_udf(result_type)
    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for texts in batches:
            transform = transform or make_transform()
            for row_slice in slice_by_bytes(texts):
                yield transform(texts[row_slice])
        # Python workers are reused, so free this task's models and buffers to keep them from leaking into later jobs.
        del transform
        gc.collect()
        pa.default_memory_pool().release_unused()

    return transform_batches(sanitize_text(text))


def slice_by_bytes(texts: pa.Array) -> list[slice]:
    """Return contiguous row slices that each hold about ``SLICE_BYTES`` of text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from concatenated bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def ragged_range(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each length: [2, 3] returns [0, 1, 0, 1, 2]."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def compute_task_count(spark: SparkSession, num_items: int, items_per_task: int) -> int:
    """Return a task count for compute-heavy work, which AQE would coalesce into too few partitions based on size."""
    return max(
        1,
        min(num_items, 2 * spark.sparkContext.defaultParallelism),
        -(-num_items // items_per_task),
    )

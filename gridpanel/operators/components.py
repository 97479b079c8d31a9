"""Connected components of a graph given as an edge list with node columns ``a`` and ``b``."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.operators.joins import attach
from gridpanel.storage.workspace import measure

# Target number of rows that a task processes at once.
CHUNK_ROWS = 200_000


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return one row per non-root ``node``, with the smallest node in its component as ``root``.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star. The number of
    iterations is logarithmic in the component size, and a node's larger neighbours are never collected in one
    task. The small-star step also merges components locally within each task, which saves most iterations.
    """
    edges, fingerprint = _small_star(
        input_edges.where("a != b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
    )
    prev_fingerprint = None
    while fingerprint["rows"] and fingerprint != prev_fingerprint:
        prev_fingerprint = fingerprint
        edges, fingerprint = _small_star(_large_star(edges))
    return edges.selectExpr("a AS node", "b AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = edges.groupBy(F.col("a").alias("b")).agg(
        F.min("b").alias("smallest")
    )
    return attach(edges, min_neighbour_df, ["b"]).selectExpr(
        "a", "coalesce(smallest, b) AS b"
    )


def _small_star(edges: DataFrame) -> tuple[DataFrame, dict]:
    """Connect each node and its smaller neighbours to the smallest node reachable within their task.

    Each task first reduces its local edges to one per node, so high-degree nodes do not become hot keys. The result
    is materialized and returned with a row count and checksum for detecting convergence.
    """
    reduced_df = edges.mapInArrow(
        lambda batches: map(_reduce_to_stars, batches), edges.schema
    )
    partitioned_df = reduced_df.repartition("a").sortWithinPartitions("a")
    stars_df = partitioned_df.mapInArrow(
        lambda batches: map(_reduce_to_stars, rebatch_by_key(batches, "a")),
        edges.schema,
    )
    return measure(
        stars_df, checksum=F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))
    )


def _reduce_to_stars(edges: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [edges[name].to_numpy(zero_copy_only=False) for name in "ab"]
    )
    node_indices, nodes = pd.factorize(endpoints, sort=True)
    roots = union_components(
        np.arange(len(nodes)), node_indices[: len(edges)], node_indices[len(edges) :]
    )
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        [nodes[is_non_root], nodes[roots[is_non_root]]], edges.schema
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup a task's batches, sorted by ``key``, into chunks of about ``CHUNK_ROWS`` without splitting a key."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= CHUNK_ROWS:
            table = pa.Table.from_batches(buffer)
            if last_key_start := pc.index(table[key], table[key][-1]).as_py():
                yield table[:last_key_start]
                buffer = table[last_key_start:].to_batches()
                row_count = row_count - last_key_start
    if row_count:
        yield pa.Table.from_batches(buffer)


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add the edges from ``a`` to ``b`` with in-memory union-find, and return each node's smallest connected node."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots

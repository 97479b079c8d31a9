"""Exact top-k inner product search using the No Random Access (NRA) algorithm (Fagin, Lotem and Naor, 2001).

Candidates are partitioned into shards and queries into blocks, both of bounded size. Each task processes a tile (one
shard and one block): it builds a sorted list per component and sign, then scans the lists in descending order until
every query's top k is determined. Spark then merges the per-shard results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpanel.llm.batches import ragged_range, compute_task_count
from gridpanel.storage.workspace import measure

# Scan depths, as fractions of the list length, at which the score bounds are checked.
_SCAN_DEPTH_FRACTIONS = (1 / 64, 1 / 8, 1 / 2, 7 / 8, 31 / 32, 127 / 128, 1)
_QUERY_BATCH_SIZE = 128


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return the top ``k`` inner products per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller id, and
    candidates with the query's own id are excluded. Rows with a null id, vector or component are dropped, and shorter
    vectors are zero-padded. Duplicate candidates are kept, duplicate queries are removed, and different queries with
    the same id share a ranking. Empty input returns no rows. A score that overflows 64 bits raises an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    query_df, num_blocks = _assign_partitions(
        _filter_valid_vectors(queries).distinct(), block_rows
    )
    candidate_df, num_shards = _assign_partitions(
        _filter_valid_vectors(candidates), shard_rows
    )
    tiles = candidate_df.selectExpr(
        f"explode(sequence(0L, {num_blocks - 1})) AS block",
        "part AS shard",
        "false AS asks",
        "vec_id",
        "vector",
    ).union(
        query_df.selectExpr(
            "part",
            f"explode(sequence(0L, {num_shards - 1}))",
            "true",
            "vec_id",
            "vector",
        )
    )
    partitioned = tiles.repartition(
        compute_task_count(tiles.sparkSession, num_blocks * num_shards, 4),
        "block",
        "shard",
    )
    local_top_k = partitioned.groupBy("block", "shard").applyInArrow(
        lambda tile: _search_tile(tile, k), "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr("cast(vec_id AS long)", "cast(vector AS array<long>)")
    return typed.where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _assign_partitions(df: DataFrame, rows_per_partition: int) -> tuple[DataFrame, int]:
    """Return the rows with a ``part`` column added, and the partition count.

    ``part`` is independent of the id and vector, so duplicates do not cause skew.
    """
    materialized, stats = measure(
        df.withColumn("part", F.xxhash64(F.monotonically_increasing_id()))
    )
    num_partitions = max(1, -(-stats["rows"] // rows_per_partition))
    return (
        materialized.withColumn("part", F.pmod("part", F.lit(num_partitions))),
        num_partitions,
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by("vec_id")
    is_query = tile["asks"].to_numpy()
    ids = tile["vec_id"].to_numpy()
    vectors = _to_exact_matrix(tile["vector"].combine_chunks())
    results = []
    if is_query.any() and not is_query.all():
        queries = vectors[is_query]
        query_ids = ids[is_query]
        candidates = vectors[~is_query]
        vec_ids = ids[~is_query]
        for query_idx, candidate_idx, _ in threshold_top_k(
            queries, query_ids, candidates, vec_ids, k
        ):
            scores = (queries[query_idx] * candidates[candidate_idx]).sum(axis=1)
            results += zip(
                query_ids[query_idx].tolist(),
                vec_ids[candidate_idx].tolist(),
                map(int, scores),
            )
    columns = [
        pa.array([row[column] for row in results], pa.int64()) for column in range(3)
    ]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _to_exact_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack the vectors as rows, using doubles if all score bounds fit in 53 bits and Python integers otherwise."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.repeat(np.arange(len(vectors)), lengths), ragged_range(lengths)] = (
        vectors.flatten().to_numpy()
    )
    max_abs = max(int(matrix.max()), -int(matrix.min()))
    return matrix.astype(float if (max_abs + 1) ** 2 * matrix.size < 2**53 else object)


def threshold_top_k(
    queries: np.ndarray,
    query_ids: np.ndarray,
    candidates: np.ndarray,
    candidate_ids: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Run NRA within a task, yielding query indices, their top-k candidate indices and the scan depth needed.

    An unseen component is bounded by the last value in its list and the most recently scanned value. A query is
    resolved once only its top k have an upper bound that reaches the k-th best lower bound. ``candidates`` must be
    sorted by ``candidate_ids``.
    """
    size = len(candidates)
    # A negative weight scans the component's list in reverse. Scaling leaves room to break ties by position.
    weights = size * np.maximum(np.hstack([queries, -queries]), 0)
    tie_breaker = np.arange(size)[::-1].astype(candidates.dtype)
    signed = np.vstack([candidates.T, -candidates.T])
    sort_order = np.argsort(-signed, axis=1)
    sorted_values = np.take_along_axis(signed, sort_order, axis=1)

    lower_bounds = np.repeat(sorted_values[:, -1:], size, axis=1)
    seen = np.zeros(signed.shape, bool)
    is_pending = np.ones(len(queries), bool)
    prev_depth = 0
    kth_idx = max(size - k, 0)
    for depth in sorted(
        {max(1, round(fraction * size)) for fraction in _SCAN_DEPTH_FRACTIONS}
    ):
        np.put_along_axis(
            lower_bounds,
            sort_order[:, prev_depth:depth],
            sorted_values[:, prev_depth:depth],
            axis=1,
        )
        np.put_along_axis(seen, sort_order[:, prev_depth:depth], True, axis=1)
        upper_bounds = np.where(seen, lower_bounds, sorted_values[:, depth - 1 : depth])
        prev_depth = depth
        pending_idx = np.flatnonzero(is_pending)
        for start in range(0, len(pending_idx), _QUERY_BATCH_SIZE):
            batch = pending_idx[start : start + _QUERY_BATCH_SIZE]
            is_self_match = query_ids[batch, None] == candidate_ids
            min_scores = weights[batch] @ lower_bounds + tie_breaker
            min_scores[is_self_match] = -np.inf
            min_scores.partition(kth_idx, axis=1)
            is_viable = (
                weights[batch] @ upper_bounds + tie_breaker
                >= min_scores[:, kth_idx, None]
            ) & ~is_self_match
            is_resolved = is_viable.sum(axis=1) <= k
            is_pending[batch[is_resolved]] = False
            query_idx, candidate_idx = np.nonzero(is_viable[is_resolved])
            yield batch[is_resolved][query_idx], candidate_idx, depth

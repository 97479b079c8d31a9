"""Pairwise correlation of time series over their shared time points, without materializing a cross join.

Each series is a row of ``name``, ``times`` and ``values``. Series are hash-partitioned into tiles of bounded size,
and a task scores a whole tile with a few matrix products. Only the results that the caller selects are emitted.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_SIDE = 2048

_MATMUL_BATCH_ROWS = 128


def compare_in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    compare_fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    tile_side: int = TILE_SIDE,
    symmetric: bool = False,
) -> DataFrame:
    """Apply ``compare_fn`` to tiles that cover every query-candidate pair within a ``cell`` exactly once.

    Each cell is split into tiles of about ``tile_side`` series per side, each sorted by name. If both inputs
    contain the same series, set ``symmetric`` to skip the redundant tiles below the diagonal.
    """
    combined = queries.withColumn("seeks", F.lit(True)).unionByName(
        candidates.withColumn("seeks", F.lit(False))
    )
    grid_sizes = combined.groupBy("cell").agg(
        F.expr(f"ceil(count_if(seeks) / {tile_side}) AS tile_rows"),
        F.expr(f"ceil(count_if(NOT seeks) / {tile_side}) AS tile_columns"),
    )
    tiled = (
        combined.join(
            F.broadcast(grid_sizes.where("tile_rows > 0 AND tile_columns > 0")), "cell"
        )
        .withColumn(
            "own", F.expr("pmod(xxhash64(name), IF(seeks, tile_rows, tile_columns))")
        )
        .withColumn(
            "other",
            F.expr("explode(sequence(0L, IF(seeks, tile_columns, tile_rows) - 1))"),
        )
        .selectExpr(
            *combined.columns,
            "IF(seeks, own, other) AS tile_row",
            "IF(seeks, other, own) AS tile_column",
        )
    )
    if symmetric:
        tiled = tiled.where("tile_row <= tile_column")

    def score_tile(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("name")
        row_series = tile[tile["seeks"]]
        column_series = tile[~tile["seeks"]]
        return (
            compare_fn(row_series, column_series)
            if len(row_series) and len(column_series)
            else pd.DataFrame()
        )

    # Tiles are small but compute-intensive, so their partitions must not be coalesced by size.
    num_partitions = 2 * queries.sparkSession.sparkContext.defaultParallelism
    tile_key = ("cell", "tile_row", "tile_column")
    return (
        tiled.repartition(num_partitions, *tile_key)
        .groupBy(*tile_key)
        .applyInPandas(score_tile, schema)
    )


def assign_single_cell(series: DataFrame) -> DataFrame:
    """Assign all series to the same cell so that every pair is compared."""
    return series.select("name", "times", "values", F.lit(0).alias("cell"))


class CentroidPartitioner:
    """Partition series into cells by similarity to the given centroids, over the union of the centroids' times."""

    def __init__(self, centroids: pd.DataFrame):
        self.count = len(centroids)
        self._axis = _count_series_per_time(centroids)[0]
        self._centres = _to_normalized_matrix(centroids, self._axis)

    def ranked(self, series: pd.DataFrame, k: int) -> np.ndarray:
        """Return the cell indices of the ``k`` most similar centroids for each series, most similar first."""
        vectors = _to_normalized_matrix(series, self._axis)
        batches = np.split(
            vectors, range(_MATMUL_BATCH_ROWS, len(vectors), _MATMUL_BATCH_ROWS)
        )
        return np.concatenate(
            [
                top_k_indices_per_row((batch @ self._centres.T).round(9), k)
                for batch in batches
            ]
        )

    def nearest(self, k: int) -> Column:
        """Return a column expression that applies ``ranked`` to each series through a pandas UDF."""

        @F.pandas_udf("array<int>")
        def nearest_cells(times: pd.Series, values: pd.Series) -> pd.Series:
            return pd.Series(
                list(self.ranked(pd.DataFrame({"times": times, "values": values}), k))
            )

        return nearest_cells("times", "values")


def iter_correlations(
    row_series: pd.DataFrame, column_series: pd.DataFrame, min_overlap: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Score a tile in row batches, yielding row indices, counts of shared time points and Pearson coefficients.

    A coefficient is ``-inf`` for self-pairs, pairs with fewer than ``min_overlap`` shared time points, and pairs
    where either series is constant over the overlap. Values should be integers so that all sums are exact.
    """
    times, series_counts = _count_series_per_time(
        pd.concat([row_series, column_series]).drop_duplicates("name")
    )
    axis = times[series_counts > 1]
    (all_x, all_mask_x), (y, mask_y) = _to_centered_matrix(
        row_series, axis
    ), _to_centered_matrix(column_series, axis)
    y, mask_y, y_squared = y.T, mask_y.T, (y * y).T
    self_indices = pd.Index(column_series["name"]).get_indexer(row_series["name"])
    for batch in np.split(
        np.arange(len(row_series)),
        range(_MATMUL_BATCH_ROWS, len(row_series), _MATMUL_BATCH_ROWS),
    ):
        x, mask_x = all_x[batch], all_mask_x[batch]
        overlap = mask_x @ mask_y
        sum_x = x @ mask_y
        sum_y = mask_x @ y
        scaled_sq_x = overlap * ((x * x) @ mask_y)
        scaled_sq_y = overlap * (mask_x @ y_squared)
        scaled_var_x = scaled_sq_x - sum_x * sum_x
        scaled_var_y = scaled_sq_y - sum_y * sum_y
        valid = (
            (overlap >= min_overlap)
            & (scaled_var_x > 1e-14 * scaled_sq_x)
            & (scaled_var_y > 1e-14 * scaled_sq_y)
        )
        valid &= self_indices[batch, None] != np.arange(len(column_series))
        with np.errstate(divide="ignore", invalid="ignore"):
            scores = (overlap * (x @ y) - sum_x * sum_y) / np.sqrt(
                scaled_var_x * scaled_var_y
            )
        yield batch, overlap, np.where(valid, scores.round(12), -np.inf)


def top_k_indices_per_row(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` largest scores, largest first, breaking ties by lowest index."""
    k = min(k, scores.shape[1])
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    above, tied = scores > cutoff, scores == cutoff
    selected = above | (
        tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
    )
    indices = np.nonzero(selected)[1].reshape(-1, k)
    order = np.argsort(
        -np.take_along_axis(scores, indices, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(indices, order, axis=1)


def _count_series_per_time(series: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct time points and the number of series that contain each."""
    return np.unique(np.concatenate(series["times"].to_list()), return_counts=True)


def _to_centered_matrix(
    series: pd.DataFrame, axis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return values on the time axis, centered on each series' rounded mean, and a presence mask. Both zero-filled."""
    lengths = series["times"].map(len).to_numpy()
    series_indices = np.repeat(np.arange(len(series)), lengths)
    times = np.concatenate(series["times"].to_list())
    values = np.concatenate(series["values"].to_list())
    values = (
        values - np.round(np.bincount(series_indices, values) / lengths)[series_indices]
    )
    on_axis = np.isin(times, axis)
    positions = series_indices[on_axis], np.searchsorted(axis, times[on_axis])
    dense, mask = np.zeros((2, len(series), len(axis)))
    dense[positions], mask[positions] = values[on_axis], 1
    return dense, mask


def _to_normalized_matrix(series: pd.DataFrame, axis: np.ndarray) -> np.ndarray:
    dense = _to_centered_matrix(series, axis)[0]
    return dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)

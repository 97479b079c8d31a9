"""Compute correlations between many columns in a single pass, using pairwise-complete observations."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpanel.functions.statistics import coefficient

_MOMENT_COLUMNS = (
    "n",
    "mean_x",
    "mean_y",
    "xx",
    "yy",
    "xy",
    "min_x",
    "max_x",
    "min_y",
    "max_y",
)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every pair of columns, with each pair's names in sorted order.

    With SQL aggregates, twenty columns would need thousands of aggregation buffers, too many for codegen. Instead,
    each task reduces its rows to centred moments with NumPy, and Spark merges one row per task and pair.
    """
    names = sorted(columns)
    pairs = list(combinations(names, 2))

    def compute_partition_moments(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        moments = np.array([_compute_moments(np.empty(0), np.empty(0))] * len(pairs))
        for batch in batches:
            values = {name: batch[name].to_numpy() for name in names}
            moments = _merge(
                moments,
                np.array([_compute_moments(values[x], values[y]) for x, y in pairs]),
            )
        yield pd.DataFrame(moments, columns=_MOMENT_COLUMNS).assign(
            pair=range(len(pairs))
        )

    partial_moments_df = df.selectExpr(
        *(f"cast({name} AS double)" for name in names)
    ).mapInPandas(
        compute_partition_moments,
        ", ".join(f"{name} double" for name in _MOMENT_COLUMNS) + ", pair int",
    )
    # Guarantee a row for every pair, even if the input has no partitions and no task runs.
    placeholder_df = df.sparkSession.range(len(pairs), numPartitions=1).selectExpr(
        "cast(id AS int) AS pair", "0D AS n"
    )
    pair_window = Window.partitionBy("pair")
    means = {
        side: F.try_divide(
            F.sum(F.expr(f"n * mean_{side}")).over(pair_window),
            F.sum("n").over(pair_window),
        )
        for side in "xy"
    }
    mean_shifts = {
        f"shift_{side}": F.col(f"mean_{side}") - global_mean
        for side, global_mean in means.items()
    }
    both_vary = F.expr("min(min_x) < max(max_x) AND min(min_y) < max(max_y)")
    correlation = coefficient(
        "sum(xy + n * shift_x * shift_y)",
        "sum(xx + n * shift_x * shift_x)",
        "sum(yy + n * shift_y * shift_y)",
    )
    return (
        partial_moments_df.unionByName(placeholder_df, allowMissingColumns=True)
        .withColumns(mean_shifts)
        .groupBy("pair")
        .agg(
            F.sum("n").cast("bigint").alias("pairs"),
            F.when(both_vary, correlation).alias("correlation_coefficient"),
        )
        .selectExpr(
            f"array({', '.join(repr(x) for x, _ in pairs)})[pair] AS measure_x",
            f"array({', '.join(repr(y) for _, y in pairs)})[pair] AS measure_y",
            "pairs",
            "correlation_coefficient",
        )
    )


def _compute_moments(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    is_complete = ~(np.isnan(x) | np.isnan(y))
    x, y = x[is_complete], y[is_complete]
    if not len(x):
        return (0, 0, 0, 0, 0, 0, np.inf, -np.inf, np.inf, -np.inf)
    mean_x, mean_y = x.mean(), y.mean()
    dx, dy = x - mean_x, y - mean_y
    return (
        len(x),
        mean_x,
        mean_y,
        dx @ dx,
        dy @ dy,
        dx @ dy,
        x.min(),
        x.max(),
        y.min(),
        y.max(),
    )


def _merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge two arrays of partial moments (Chan, Golub and LeVeque, 1979), each with one row per column pair."""
    merged = a + b
    weight_b = b[:, 0] / np.maximum(merged[:, 0], 1)
    dx, dy = (b[:, 1:3] - a[:, 1:3]).T
    merged[:, 1:3] = a[:, 1:3] + np.column_stack([dx, dy]) * weight_b[:, None]
    merged[:, 3:6] += (
        np.column_stack([dx * dx, dy * dy, dx * dy]) * (a[:, 0] * weight_b)[:, None]
    )
    merged[:, 6::2] = np.minimum(a[:, 6::2], b[:, 6::2])
    merged[:, 7::2] = np.maximum(a[:, 7::2], b[:, 7::2])
    return merged

"""Theil-Sen estimator: the median of the pairwise slopes of a series."""

from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of slopes held in memory at once.
SLOPES_PER_BLOCK = 1_000_000


def median_slope(
    times_col: str, values_col: str, block_size: int = SLOPES_PER_BLOCK
) -> Column:
    """Compute the exact median slope from two integer array columns. Times must be strictly increasing."""

    def compute_median_slope(t: np.ndarray, y: np.ndarray) -> float | None:
        n_pairs = len(t) * (len(t) - 1) // 2
        mid_ranks = {(n_pairs - 1) // 2, n_pairs // 2}
        return (
            sum(_select_kth_slope(t, y, k, block_size) for k in mid_ranks)
            / len(mid_ranks)
            if n_pairs
            else None
        )

    @F.pandas_udf("double")
    def median_slopes(times_batch: pd.Series, values_batch: pd.Series) -> pd.Series:
        return pd.Series(
            map(compute_median_slope, times_batch, values_batch), dtype="float64"
        )

    return median_slopes(times_col, values_col)


def _select_kth_slope(
    times: np.ndarray, values: np.ndarray, k: int, block_size: int
) -> float:
    """Find the k-th smallest slope (zero-based) with a blockwise quickselect.

    Each block's pivot candidate is its slope at the target quantile, which is usually exact or close. Alternate
    iterations use the block medians instead, which is guaranteed to eliminate a quarter of the remaining slopes.
    """
    low, high, remaining = -np.inf, np.inf, len(times) * (len(times) - 1) // 2

    def iter_blocks() -> Iterator[np.ndarray]:
        step = max(1, block_size // len(times))
        for start in range(0, len(times), step):
            dt = times - times[start : start + step, None]
            dy = values - values[start : start + step, None]
            slopes = dy[dt > 0] / dt[dt > 0]
            if len(in_range := slopes[(low < slopes) & (slopes < high)]):
                yield in_range

    for use_target_rank in cycle((True, False)):
        rank = k if use_target_rank else remaining // 2
        candidates = sorted(
            (np.sort(block)[rank * len(block) // remaining], len(block))
            for block in iter_blocks()
        )
        pivot, _ = candidates[
            np.searchsorted(np.cumsum([size for _, size in candidates]), remaining / 2)
        ]
        n_lt, n_le = np.sum(
            [
                ((block < pivot).sum(), (block <= pivot).sum())
                for block in iter_blocks()
            ],
            axis=0,
        )
        if k < n_lt:
            high, remaining = pivot, n_lt
        elif k >= n_le:
            low, k, remaining = pivot, k - n_le, remaining - n_le
        else:
            return float(pivot)

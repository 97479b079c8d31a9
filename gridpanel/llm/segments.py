"""Find all maximal-scoring segments of score sequences in linear time (Ruzzo and Tompa, 1999)."""

from itertools import pairwise

import numpy as np


def find_maximal_segments(scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return (first index, last index, score) per maximal segment of the integer sequences delimited by ``offsets``.

    A sequence's highest-scoring segment is maximal, and the same rule applies recursively to its left and right.
    """
    prefix_sums = np.cumulative_sum(scores, dtype=np.int64, include_initial=True)
    positive_idx = np.flatnonzero(scores > 0)
    candidates = list(
        zip(
            positive_idx.tolist(),
            prefix_sums[positive_idx].tolist(),
            prefix_sums[positive_idx + 1].tolist(),
        )
    )
    segments = []
    for start, end in pairwise(np.searchsorted(positive_idx, offsets).tolist()):
        # Each entry's last field is the index of the nearest earlier entry with a lower starting prefix sum.
        stack = []
        for last, start_sum, end_sum in candidates[start:end]:
            first, prev_idx = last, len(stack) - 1
            while True:
                while prev_idx >= 0 and stack[prev_idx][2] >= start_sum:
                    prev_idx = stack[prev_idx][4]
                if prev_idx < 0 or stack[prev_idx][3] >= end_sum:
                    break
                merge_idx = prev_idx
                first, _, start_sum, _, prev_idx = stack[merge_idx]
                del stack[merge_idx:]
            stack.append((first, last, start_sum, end_sum, prev_idx))
        segments += [
            (first, last, end_sum - start_sum)
            for first, last, start_sum, end_sum, _ in stack
        ]
    return np.array(segments, np.int64).reshape(-1, 3)

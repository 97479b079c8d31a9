"""Test top-k search against brute-force scoring of every candidate."""

import numpy as np
import pytest

from gridpanel.llm.queries import nearest_vectors
from gridpanel.llm.query_sql import NEAREST_VECTORS_SQL
from gridpanel.llm.top_k import threshold_top_k, top_k
from gridpanel.storage.workspace import create_small_df
from tests.comparison import assert_same_table, collect_sorted_rows
from tests.llm.corpus import run_sql


def search(spark, queries, candidates, k, **tile_sizes):
    dfs = (
        create_small_df(spark, rows, "vec_id long, vector array<long>")
        for rows in (queries, candidates)
    )
    return collect_sorted_rows(top_k(*dfs, k, **tile_sizes))


def test_nearest_vectors_matches_reference_sql(spark, odd_corpus):
    assert_same_table(
        nearest_vectors(spark, odd_corpus), run_sql(NEAREST_VECTORS_SQL, odd_corpus)
    )


@pytest.mark.parametrize("spread", [1, 100, 10**9])
def test_ranking_is_exact_with_small_tiles_ties_and_large_scores(spark, spread):
    vectors = list(
        enumerate(
            np.random.default_rng(0).integers(-spread, spread + 1, (200, 4)).tolist()
        )
    )
    expected = []
    for query_id, query in vectors[::10]:
        ranked = sorted(
            (-int(np.dot(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:7], 1)
        ]
    assert (
        search(spark, vectors[::10], vectors, 7, shard_rows=30, block_rows=8)
        == expected
    )


def test_returns_all_valid_candidates_of_any_dimension_when_fewer_than_k(spark):
    candidates = [
        (0, [1, 1]),
        (1, [-3]),
        (2, []),
        (3, [0, 2, 9]),
        (4, None),
        (5, [1, None]),
    ]
    assert search(spark, candidates[:1], candidates, 5) == [
        (0, 1, 3, 2),
        (0, 2, 2, 0),
        (0, 3, 1, -3),
    ]
    assert search(spark, candidates[:1], candidates[:1], 5) == []


def test_threshold_algorithm_terminates_early_for_dominant_candidates():
    vectors = np.random.default_rng(0).integers(0, 10, (640, 3)).astype(float)
    vectors[[17, 400]] = 100
    [(_, row_indices, depth)] = threshold_top_k(
        np.ones((1, 3)), np.array([-1]), vectors, np.arange(640), 2
    )
    assert (row_indices.tolist(), depth) == ([17, 400], 10)

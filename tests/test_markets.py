"""Tests for price peers and market regions, using a pandas pairwise state correlation matrix as the reference."""

import numpy as np
import pytest

from gridpanel.analytics.markets import (
    find_market_regions,
    find_nearest_peers,
    price_peers,
)
from gridpanel.plans.summary import read_panel
from gridpanel.storage.workspace import materialize
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="module")
def panel(spark, samples):
    return materialize(read_panel(spark, str(samples / "sf0.1"), "price"))


@pytest.fixture(scope="module")
def similarities(panel):
    pdf = panel.selectExpr(
        "state", "year * 12 + month AS time", "cast(price * 100 AS double) AS price"
    ).toPandas()
    prices = pdf.pivot(index="time", columns="state", values="price")
    correlations = (
        prices.reindex(range(pdf.time.min(), pdf.time.max() + 1))
        .diff()
        .corr(min_periods=12)
    )
    return correlations.mask(np.eye(len(correlations), dtype=bool))


def test_full_recall_search_with_small_tiles_finds_exact_nearest_peers(
    panel, similarities
):
    actual = (
        find_nearest_peers(panel, recall=1, tile_side=90)
        .toPandas()
        .sort_values("peer_rank")
    )
    assert set(actual.state) == set(similarities.dropna(how="all").index)
    for state, peers in actual.groupby("state"):
        assert peers.similarity.to_list() == pytest.approx(
            similarities[state].nlargest(5).to_list()
        )
        assert peers.similarity.to_list() == pytest.approx(
            similarities[state][peers.peer].to_list()
        )


def test_approximate_search_finds_nearest_peers_within_tolerance(
    spark, samples, similarities
):
    actual = price_peers(spark, str(samples / "sf0.1")).toPandas()
    assert actual.groupby("state").peer.nunique().to_dict() == dict.fromkeys(
        similarities.dropna(how="all").index, 5
    )
    assert actual.similarity.to_list() == pytest.approx(
        [similarities[a][b] for a, b in zip(actual.state, actual.peer)]
    )
    fifth_best_scores = similarities.apply(lambda scores: scores.nlargest(5).min())
    assert (
        actual.similarity >= actual.state.map(fifth_best_scores) - 0.02
    ).mean() >= 0.9


def test_search_expands_for_states_with_too_few_candidates(panel, similarities):
    actual = find_nearest_peers(panel, peers=30, recall=0, sampled_states=20).toPandas()
    peer_counts = similarities.count()
    assert (
        actual.groupby("state").size().to_dict()
        == peer_counts[peer_counts > 0].clip(upper=30).to_dict()
    )


@pytest.mark.parametrize(("threshold", "tile_side"), [(0.8, 90), (0.95, 1000)])
def test_regions_match_connected_components(panel, similarities, threshold, tile_side):
    adjacency = (similarities >= threshold).to_numpy()
    reachable = adjacency | np.eye(len(adjacency), dtype=bool)
    for _ in range(10):
        reachable = reachable.astype(float) @ reachable > 0
    states = similarities.index
    expected = zip(
        states,
        states[reachable.argmax(axis=1)],
        reachable.sum(axis=1),
        adjacency.sum(axis=1),
    )
    assert collect_sorted_rows(
        find_market_regions(panel, threshold, tile_side)
    ) == sorted(expected)

"""Test generic operators against brute-force results, using low thresholds to exercise large-input code paths."""

import random
from datetime import date, timedelta
from itertools import combinations
from statistics import median

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridpanel.analytics.correlations import correlate, add_correlation_labels
from gridpanel.functions.slopes import median_slope
from gridpanel.functions.statistics import is_imbalanced
from gridpanel.operators.components import (
    CHUNK_ROWS,
    find_connected_components,
    rebatch_by_key,
)
from gridpanel.operators.keys import DuplicateKeyError, require_unique
from gridpanel.operators.moments import correlation_matrix
from gridpanel.operators.ordered import OrderedRows
from gridpanel.operators.spells import merge_date_ranges
from tests.comparison import collect_sorted_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("largest_whole_group", [50, 5000])
def test_running_aggregates_match_window_functions(
    spark, configure, largest_whole_group
):
    configure(NO_COALESCE_CONF)
    df = spark.range(2000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 40 END AS key",
        "nullif(pmod(hash(id), 90), 0) AS value",
    )
    ordered = OrderedRows.of(df, ["key"], "id", largest_whole_group)
    result = ordered.running(
        before={"total": ("sum", "value")}, after={"least": ("min", "value")}
    )
    expected = df.selectExpr(
        "*",
        "coalesce(sum(value) OVER (PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)",
        "min(value) OVER (PARTITION BY key ORDER BY id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
    )
    assert collect_sorted_rows(result.rows) == collect_sorted_rows(expected)
    hot_key_block_count = (
        ordered.blocked.where("key = 7").select("_block").distinct().count()
    )
    assert (hot_key_block_count > 2) == (largest_whole_group == 50)


@pytest.mark.parametrize("in_one_task", ["true", "false"])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, configure, in_one_task
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": in_one_task})
    rng = random.Random(2)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((130, leaf) for leaf in range(100, 160)),
        (500, 500),
        (130, 101),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(50)]
    component = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        component |= dict.fromkeys(merged := component[a] | component[b], merged)
    roots = find_connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert collect_sorted_rows(roots) == sorted(
        (node, min(nodes)) for node, nodes in component.items() if node != min(nodes)
    )


def test_rebatch_by_key_never_splits_a_key_across_chunks():
    keys = np.repeat([1, 2, 3, 4], [10, 2 * CHUNK_ROWS, CHUNK_ROWS - 5, 10])
    chunks = list(rebatch_by_key(pa.table({"key": keys}).to_batches(10_000), "key"))
    assert [chunk["key"].unique().to_pylist() for chunk in chunks] == [
        [1],
        [2],
        [3],
        [4],
    ]
    assert sum(map(len, chunks)) == len(keys)


@pytest.mark.parametrize("block_slopes", [100, 10**6])
def test_median_slope_matches_median_of_pairwise_slopes(spark, block_slopes):
    rng = random.Random(4)
    series = [([3], [7]), ([1, 5], [2, 2]), ([1, 2, 119_000], [-(10**10), 10**10, 1])]
    for length in (*range(2, 40), 600):
        times = sorted(rng.sample(range(24_000, 24_700), length))
        series.append(
            (
                times,
                [rng.randint(-(5 ** (length % 9)), 5 ** (length % 9)) for _ in times],
            )
        )
    df = spark.createDataFrame(series, "times array<int>, values array<bigint>")
    for times, values, slope in df.select(
        "*", median_slope("times", "values", block_slopes)
    ).collect():
        slopes = [
            (b[1] - a[1]) / (b[0] - a[0])
            for a, b in combinations(zip(times, values), 2)
        ]
        assert slope == (
            pytest.approx(median(slopes), rel=1e-12, abs=0) if slopes else None
        )


def test_correlation_matrix_uses_pairwise_complete_rows(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    df = spark.range(300, numPartitions=5).selectExpr(
        "1e6 + id / 7 AS a",
        "IF(id % 3 = 0, NULL, sin(id) + id / 99) AS b",
        "IF(id % 3 = 0, id, 0.1D) AS c",
    )
    expected = df.toPandas().corr()
    assert collect_sorted_rows(correlation_matrix(df, df.columns)) == [
        ("a", "b", 200, pytest.approx(expected.a.b)),
        ("a", "c", 300, pytest.approx(expected.a.c)),
        ("b", "c", 200, None),
    ]


def test_correlation_is_null_for_constant_column_despite_rounding_error(spark):
    df = spark.range(5000, numPartitions=7).selectExpr(
        "id % 100 AS key", "0.1D * (id % 100) AS x", "sin(id) AS y"
    )
    assert set(
        collect_sorted_rows(
            add_correlation_labels(correlate(df, "x", "y", ["key"])).drop("key")
        )
    ) == {(50, None, None, None)}


def test_correlations_are_labeled_with_strength_and_direction(spark):
    pairs = {
        "a": [(1, 2), (2, 3), (3, 7), (9, None)],
        "b": [(1, 1), (2, 2), (3, 1)],
        "c": [(1, 3), (2, 1), (3, 2)],
    }
    df = spark.createDataFrame(
        [(key, *pair) for key in pairs for pair in pairs[key]],
        "key string, x int, y int",
    )
    assert collect_sorted_rows(
        add_correlation_labels(correlate(df, "x", "y", ["key"]))
    ) == [
        ("a", 3, pytest.approx(0.944911), "strong", "positive"),
        ("b", 3, 0, "weak", "none"),
        ("c", 3, -0.5, "moderate", "negative"),
    ]


def test_groups_are_imbalanced_at_three_to_one_ratio(spark):
    sizes = spark.createDataFrame(
        pd.DataFrame({"year": np.repeat([1, 2], 3), "size": [2, 6, 0, 2, 5, 0]})
    )
    assert set(
        collect_sorted_rows(sizes.select("year", is_imbalanced("size", "year")))
    ) == {(1, True), (2, False)}


def test_merges_adjacent_and_nested_date_ranges(spark):
    start = date(2023, 12, 25)
    offsets = ((0, 9), (2, 3), (10, 10), (12, 13))
    ranges = [
        (1, start + timedelta(first), start + timedelta(last))
        for first, last in offsets
    ]
    merged = merge_date_ranges(
        spark.createDataFrame(ranges, "key int, a date, b date"),
        ["key"],
        "a",
        "b",
        F.count("*"),
    )
    assert collect_sorted_rows(merged) == [
        (1, "2023-12-25", "2024-01-04", 11, 3),
        (1, "2024-01-06", "2024-01-07", 2, 1),
    ]


def test_require_unique_reports_duplicate_key(spark):
    require_unique(spark.range(3), ["id"])
    with pytest.raises(DuplicateKeyError, match="'id': 0"):
        require_unique(spark.range(3).union(spark.range(1)), ["id"])

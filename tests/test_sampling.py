"""Test that sampling is uniform and reproducible, and that bootstrap intervals match a NumPy reference."""

import numpy as np
import pytest

from gridpanel.analytics.sampling import (
    bootstrap_by_state,
    correlation_interval,
    sample_per_year,
    scatter_sample,
)
from tests.comparison import collect_sorted_rows
from tests.rows import price, make_reading


@pytest.fixture(scope="module")
def points(spark):
    """Return monthly points, correlated within each state, for 40 states in 2023 and three in 2024."""
    return spark.range(43 * 12).selectExpr(
        "format_string('S%02d', id div 12) AS state",
        "IF(id div 12 < 40, 2023, 2024) AS year",
        "cast(id % 12 + 1 AS int) AS month",
        "cast(pmod(hash(id div 12), 50) + id % 12 AS decimal(10,2)) AS x",
        "cast(x / 2 + pmod(hash(id div 12, 1), 40) + pmod(hash(id), 5) AS decimal(10,2)) AS y",
    )


def test_sample_is_uniform_and_deterministic_per_seed(points):
    sample = sample_per_year(points, 100, seed=1)
    pdf = sample.toPandas().sort_values("draw")
    assert pdf.groupby("year").draw.agg(list).to_dict() == {
        2023: [*range(1, 101)],
        2024: [*range(1, 37)],
    }
    assert set(collect_sorted_rows(sample, "year", "year_points", "weight")) == {
        (2023, 480, 4.8),
        (2024, 36, 1),
    }
    assert sample.select(points.columns).exceptAll(points).isEmpty()
    assert 0.35 < (pdf[pdf.year == 2023].state < "S20").mean() < 0.65
    assert collect_sorted_rows(
        sample_per_year(points.repartition(3), 100, seed=1)
    ) == collect_sorted_rows(sample)
    assert collect_sorted_rows(
        sample_per_year(points, 100, seed=2)
    ) != collect_sorted_rows(sample)


@pytest.mark.parametrize("states_per_task", [7, 1000])
def test_confidence_interval_matches_cluster_bootstrap_by_state(
    points, states_per_task
):
    states = (
        points.where("year = 2023")
        .orderBy("state")
        .toPandas()[["x", "y"]]
        .to_numpy(float)
        .reshape(40, 12, 2)
    )
    resamples = np.random.default_rng(0).integers(40, size=(5000, 40))
    coefficients = np.array(
        [np.corrcoef(states[indices].reshape(-1, 2).T)[0, 1] for indices in resamples]
    )

    row_2023, row_2024 = (
        bootstrap_by_state(points, "x", "y", 3, states_per_task=states_per_task)
        .orderBy("year")
        .collect()
    )
    assert row_2023.correlation_coefficient == pytest.approx(
        np.corrcoef(states.reshape(-1, 2).T)[0, 1]
    )
    assert 0.01 < (coefficients < row_2023.lower_bound).mean() < 0.04
    assert 0.01 < (coefficients > row_2023.upper_bound).mean() < 0.04
    assert (
        row_2024.pairs,
        row_2024.num_states,
        row_2024.lower_bound,
        row_2024.upper_bound,
    ) == (36, 3, None, None)


def test_handles_duplicates_incomplete_pairs_and_constant_columns(spark, inputs):
    """Only one state differs in 2022, so about a third of resamples have no coefficient. No state differs in 2023."""
    rows = [(f"S{state}", year, 1) for state in range(10) for year in (2022, 2023)]
    rows[0] = ("S0", 2022, 2)
    prices = [
        price(state, f"{year}-01", str(value), sector)
        for state, year, value in rows
        for sector in ("ALL", "RES")
    ]
    data_dir = inputs(
        raw_prices=[
            *prices,
            *prices,
            price("S0", "2022-02", "5"),
            price("S0", "2022-02", "5", "RES"),
        ],
        raw_weather=[
            make_reading(state, f"{year}-01-01", "TAVG", value)
            for state, year, value in rows
        ],
    )
    assert collect_sorted_rows(correlation_interval(spark, data_dir)) == [
        (2022, 10, 10, 1, 1, 1),
        (2023, 10, 10, None, None, None),
    ]
    assert collect_sorted_rows(
        scatter_sample(spark, data_dir, size=1), "year", "month", "weight"
    ) == [(2022, 1, 10), (2023, 1, 10)]

"""Decompose prices into monthly levels and state offsets (two-way fixed effects) by least squares.

A state's optimal offset is its mean price minus the mean level of its months. Substituting this leaves one linear
equation per month, regardless of the number of states. Spark aggregates this small system and the driver solves it.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.functions.dates import with_month_number
from gridpanel.operators.components import union_components
from gridpanel.plans.summary import read_panel
from gridpanel.schemas import MONTH_KEY
from gridpanel.storage.workspace import create_small_df, materialize


def decompose_prices(panel: DataFrame) -> DataFrame:
    """Add ``month_level`` and ``fitted_price``. Offsets average 0 within each set of states connected by shared months."""
    state_window = Window.partitionBy("state")
    prices_df = materialize(
        with_month_number(panel.select(*MONTH_KEY, "price")).withColumns(
            {
                "weight": 1 / F.count("*").over(state_window),
                "state_mean": F.sum("price").over(state_window).cast("double")
                / F.count("*").over(state_window),
                "first_month": F.min("month_number").over(state_window),
            }
        )
    )
    # Collects only one row per calendar month to the driver.
    month_stats = (
        prices_df.groupBy("month_number")
        .agg(
            F.expr("count(*) AS states"),
            F.expr("sum(price - state_mean) AS excess"),
            F.expr("sum(weight) AS weight"),
            F.expr("sum(weight * state_mean) AS weighted_mean"),
            F.expr("collect_set(first_month) AS linked"),
        )
        .toArrow()
        .sort_by("month_number")
        .to_pandas()
    )
    component_ids = _label_connected_components(month_stats)
    levels = _solve_month_levels(
        month_stats, component_ids, _compute_month_pair_weights(prices_df)
    )
    offset_sums = np.bincount(
        component_ids, month_stats.weighted_mean - month_stats.weight * levels
    )
    levels = (
        levels
        + offset_sums[component_ids]
        / np.bincount(component_ids, month_stats.weight)[component_ids]
    )
    fitted = (
        F.col("month_level")
        + F.col("state_mean")
        - F.avg("month_level").over(state_window)
    )
    return _join_month_levels(prices_df, month_stats, levels).select(
        *MONTH_KEY, "price", "month_level", fitted.alias("fitted_price")
    )


def _label_connected_components(month_stats: pd.DataFrame) -> np.ndarray:
    """Label each month with the index of the earliest month connected to it through shared states."""
    edges = month_stats.linked.explode()
    neighbour_indices = np.searchsorted(
        month_stats.month_number, edges.to_numpy(np.int64)
    )
    return union_components(
        np.arange(len(month_stats)), edges.index.to_numpy(), neighbour_indices
    )


def _join_month_levels(
    df: DataFrame, month_stats: pd.DataFrame, levels: np.ndarray
) -> DataFrame:
    levels_df = create_small_df(
        df.sparkSession,
        zip(month_stats.month_number, levels),
        "month_number int, month_level double",
    )
    return df.join(F.broadcast(levels_df), "month_number")


def _compute_month_pair_weights(df: DataFrame) -> pd.DataFrame:
    """For each co-occurring pair of months, sum 1 / (the state's month count) over the states that report both."""

    def compute_partial_weights(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            state_months = batch["months"].reset_index(drop=True).explode()
            month_numbers, month_indices = np.unique(
                state_months.to_numpy(np.int64), return_inverse=True
            )
            incidence = np.zeros((len(batch), len(month_numbers)))
            incidence[state_months.index, month_indices] = 1
            pair_weights = incidence.T @ (
                incidence / incidence.sum(axis=1, keepdims=True)
            )
            i, j = np.nonzero(pair_weights)
            yield pd.DataFrame(
                {
                    "one": month_numbers[i],
                    "other": month_numbers[j],
                    "weight": pair_weights[i, j],
                }
            )

    return (
        df.groupBy("state")
        .agg(F.collect_list("month_number").alias("months"))
        .mapInPandas(compute_partial_weights, "one bigint, other bigint, weight double")
        .groupBy("one", "other")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
        .to_pandas()
    )


def _solve_month_levels(
    month_stats: pd.DataFrame, component_ids: np.ndarray, pair_weights: pd.DataFrame
) -> np.ndarray:
    """Solve for the monthly levels with the preconditioned conjugate gradient method.

    Levels are identified only up to a constant per component, so each component's levels are constrained to sum to 0.
    """
    i, j = (
        np.searchsorted(month_stats.month_number, pair_weights[name])
        for name in ("one", "other")
    )
    state_counts = month_stats.states.to_numpy()
    residual = month_stats.excess.to_numpy()
    levels = np.zeros(len(month_stats))
    direction = residual / state_counts
    norm_sq = residual @ direction
    tolerance = 1e-26 * max(norm_sq, 1)
    # In exact arithmetic, one iteration per month would be enough to converge.
    for _ in range(10 * len(month_stats) + 1):
        if norm_sq <= tolerance:
            return levels
        matvec = (
            state_counts * direction
            - np.bincount(i, pair_weights.weight * direction[j])
            + np.bincount(component_ids, direction)[component_ids]
        )
        step_size = norm_sq / (direction @ matvec)
        levels = levels + step_size * direction
        residual = residual - step_size * matvec
        norm_sq, prev_norm_sq = residual @ (residual / state_counts), norm_sq
        direction = residual / state_counts + norm_sq / prev_norm_sq * direction
    raise ArithmeticError("The monthly price levels do not converge.")


def price_level_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index that stays comparable as the set of reporting states changes."""
    return decompose_prices(read_panel(spark, data_dir, "price"))

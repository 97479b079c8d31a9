"""Random sampling and bootstrapping. Results depend only on the seed and the data, not on partitioning."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.functions.statistics import coefficient, pearson
from gridpanel.operators.ordered import OrderedRows
from gridpanel.plans.summary import read_panel
from gridpanel.schemas import MONTH_KEY
from gridpanel.storage.workspace import materialize

NUM_RESAMPLES = 2000
MIN_BOOTSTRAP_STATES = 10
STATES_PER_TASK = 1024

# Sufficient statistics for the Pearson correlation, summed per state and year and added to a resample on each draw.
_PEARSON_SUM_TERMS = {
    "n": "1",
    "x": "x",
    "y": "y",
    "xx": "x * x",
    "yy": "y * y",
    "xy": "x * y",
}


def sample_per_year(points_df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` panel rows per year uniformly, with the inverse sampling fraction as ``weight``."""
    points_df = materialize(
        points_df.withColumn("lot", F.xxhash64(F.lit(seed), *MONTH_KEY))
    )
    sort_keys = ("lot", "state", "month")
    # Sample within shards of each year first to keep the final per-year window small.
    num_shards = points_df.sparkSession.sparkContext.defaultParallelism
    shard_window = Window.partitionBy("year", F.pmod("lot", F.lit(num_shards))).orderBy(
        *sort_keys
    )
    candidates_df = points_df.withColumn(
        "draw", F.row_number().over(shard_window)
    ).where(F.col("draw") <= size)
    year_window = Window.partitionBy("year").orderBy(*sort_keys)
    sample_df = candidates_df.withColumn(
        "draw", F.row_number().over(year_window)
    ).where(F.col("draw") <= size)
    year_counts_df = points_df.groupBy("year").agg(F.count("*").alias("year_points"))
    passthrough_cols = [
        name for name in points_df.columns if name not in ("year", "lot")
    ]
    weight_sql = f"year_points / least(year_points, {int(size)}) AS weight"
    return sample_df.join(year_counts_df, "year").selectExpr(
        "year", "draw", *passthrough_cols, "year_points", weight_sql
    )


def bootstrap_by_state(
    panel_df: DataFrame,
    x: str,
    y: str,
    seed: int,
    num_resamples: int = NUM_RESAMPLES,
    states_per_task: int = STATES_PER_TASK,
) -> DataFrame:
    """Compute each year's correlation with a 95% confidence interval from a cluster bootstrap over states.

    Whole states are resampled because months within a state are not independent. Each state is first aggregated to
    six sufficient statistics, then each task computes the contribution of its block of states to every resample.
    """
    # Scale the measures to whole numbers so that floating-point sums do not depend on summation order.
    scaled_exprs = (
        f"cast({x} * 1000 AS double) AS x",
        f"cast({y} * 1000 AS double) AS y",
    )
    points_df = materialize(
        panel_df.selectExpr("year", "state", *scaled_exprs).dropna()
    )
    yearly_df = points_df.groupBy("year").agg(
        F.count("*").alias("pairs"),
        F.count_distinct("state").alias("num_states"),
        pearson("x", "y").alias("correlation_coefficient"),
    )
    state_sums_df = points_df.groupBy("year", "state").agg(
        *(F.expr(f"sum({term}) AS {name}") for name, term in _PEARSON_SUM_TERMS.items())
    )
    indexed_states = OrderedRows.of(state_sums_df, ["year"], "state").running(
        before={"position": ("sum", "1")}, after={"later": ("sum", "1")}
    )

    def compute_block_sums(block_pdf: pd.DataFrame) -> pd.DataFrame:
        block_pdf = block_pdf.sort_values("position")
        year, start, num_following = (
            int(block_pdf[name].iloc[0]) for name in ("year", "position", "later")
        )
        seed_prefix = [seed % 2**64, year]
        population_size = start + num_following + 1
        cumulative_draws = [
            _count_draws_below(seed_prefix, boundary, population_size, num_resamples)
            for boundary in (start, start + len(block_pdf))
        ]
        rng = np.random.default_rng([*seed_prefix, 0, start])
        draw_counts = rng.multinomial(
            cumulative_draws[1] - cumulative_draws[0],
            np.full(len(block_pdf), 1 / len(block_pdf)),
        )
        sums = draw_counts.astype(float) @ block_pdf[list(_PEARSON_SUM_TERMS)].to_numpy(
            float
        )
        return pd.DataFrame(sums, columns=list(_PEARSON_SUM_TERMS)).assign(
            year=year, resample=np.arange(num_resamples)
        )

    scaled_var_x = "n * xx - x * x"
    scaled_var_y = "n * yy - y * y"
    bounds_df = (
        indexed_states.rows.withColumn(
            "block", F.expr(f"position div {states_per_task}")
        )
        .repartition(
            panel_df.sparkSession.sparkContext.defaultParallelism, "year", "block"
        )
        .groupBy("year", "block")
        .applyInPandas(
            compute_block_sums,
            ", ".join(f"{name} double" for name in _PEARSON_SUM_TERMS)
            + ", year int, resample int",
        )
        .groupBy("year", "resample")
        .agg(*(F.sum(name).alias(name) for name in _PEARSON_SUM_TERMS))
        .where(f"{scaled_var_x} > 1e-14 * n * xx AND {scaled_var_y} > 1e-14 * n * yy")
        .groupBy("year")
        .agg(
            F.percentile(
                coefficient("n * xy - x * y", scaled_var_x, scaled_var_y),
                [0.025, 0.975],
            ).alias("bounds")
        )
    )
    is_reliable_sql = (
        f"num_states >= {MIN_BOOTSTRAP_STATES} AND correlation_coefficient IS NOT NULL"
    )
    return yearly_df.join(bounds_df, "year", "left").selectExpr(
        *yearly_df.columns,
        f"IF({is_reliable_sql}, bounds[0], NULL) AS lower_bound",
        f"IF({is_reliable_sql}, bounds[1], NULL) AS upper_bound",
    )


def _count_draws_below(
    seed_prefix: list[int], boundary: int, population_size: int, num_resamples: int
) -> np.ndarray:
    """Count how many of each resample's ``population_size`` draws fall on positions below ``boundary``.

    Repeatedly bisect the range containing the boundary, splitting its draws binomially between the two halves.
    Each split has its own deterministic seed, so all tasks get the same result without coordination.
    """
    low, high = 0, population_size
    draws_below = np.zeros(num_resamples, np.int64)
    draws_in_range = np.full(num_resamples, population_size)
    while low < boundary < high:
        middle = (low + high) // 2
        left_draws = np.random.default_rng([*seed_prefix, 1, low, high]).binomial(
            draws_in_range, (middle - low) / (high - low)
        )
        if boundary < middle:
            high, draws_in_range = middle, left_draws
        else:
            low = middle
            draws_below = draws_below + left_draws
            draws_in_range = draws_in_range - left_draws
    return draws_below + draws_in_range if boundary == high else draws_below


def scatter_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a seeded random sample of temperature and price points for plotting, stratified by year."""
    return sample_per_year(
        read_panel(spark, data_dir, "avg_temp_f", "price_residential").dropna(),
        size,
        seed,
    )


def correlation_interval(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a 95% confidence interval for each year's correlation of temperature and residential price."""
    x, y = "avg_temp_f", "price_residential"
    return bootstrap_by_state(read_panel(spark, data_dir, x, y), x, y, seed)

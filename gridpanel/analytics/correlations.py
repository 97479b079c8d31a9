"""Correlations between measures. Undefined coefficients are returned as null rather than raising an error."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.dates import month_range_window, with_month_number
from gridpanel.functions.statistics import (
    coefficient,
    direction,
    pair_count,
    pearson,
    correlation_strength,
)
from gridpanel.operators.joins import attach
from gridpanel.operators.moments import correlation_matrix
from gridpanel.operators.ordered import compute_value_ranks
from gridpanel.plans.summary import read_panel, read_summary
from gridpanel.schemas import MEASURES, MONTH_KEY
from gridpanel.storage.workspace import materialize

# The weather measure that drives each fuel's generation.
FUEL_WEATHER_COLUMNS = {
    "wind": "avg_wind_speed_mph",
    "hydro": "total_precipitation_inches",
    "solar": "avg_temp_f",
    "natural_gas": "avg_temp_f",
}
MAX_LAG_MONTHS = 3
MIN_LAGGED_PAIRS = 6


def correlate(
    df: DataFrame, x: str, y: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the pair count and Pearson correlation, overall or per group, excluding null group keys."""
    filtered_df = df.dropna(subset=list(group_cols)) if group_cols else df
    return filtered_df.groupBy(*group_cols).agg(
        pair_count(x, y).alias("pairs"), pearson(x, y).alias("correlation_coefficient")
    )


def add_correlation_labels(
    correlations_df: DataFrame, coefficient_col: str = "correlation_coefficient"
) -> DataFrame:
    """Add ``strength`` and ``direction`` labels for each coefficient."""
    return correlations_df.withColumns(
        {
            "strength": correlation_strength(coefficient_col),
            "direction": direction(coefficient_col),
        }
    )


def build_scatter_points(summary_df: DataFrame, x: str, y: str) -> DataFrame:
    """Return scatter plot points with the overall and per-state correlation coefficients."""
    points_df = materialize(summary_df.select(*MONTH_KEY, x, y).dropna(subset=[x, y]))
    overall_corr = points_df.select(pearson(x, y)).scalar()
    state_corr_df = points_df.groupBy("state").agg(
        pearson(x, y).alias("state_coefficient")
    )
    return attach(points_df, state_corr_df, ["state"]).select(
        *points_df.columns,
        overall_corr.alias("correlation_coefficient"),
        "state_coefficient",
    )


def compute_lagged_weather_correlations(panel_df: DataFrame) -> DataFrame:
    """Correlate each fuel's generation with its weather measure per state, at lags of 0 to 3 months."""
    lags = range(MAX_LAG_MONTHS + 1)
    lagged_weather_exprs = {
        f"{weather_col}_{lag}": F.max(weather_col).over(month_range_window(-lag, -lag))
        for weather_col in FUEL_WEATHER_COLUMNS.values()
        for lag in lags
    }
    pair_structs_sql = ", ".join(
        f"struct('{fuel}' AS fuel, {lag} AS lag_months, generation_{fuel} AS generation, {weather_col}_{lag} AS weather)"
        for fuel, weather_col in FUEL_WEATHER_COLUMNS.items()
        for lag in lags
    )
    cast_df = panel_df.withColumns(
        {
            name: F.col(name).cast("double")
            for name in panel_df.columns
            if name in MEASURES
        }
    )
    pairs_df = (
        with_month_number(cast_df)
        .withColumns(lagged_weather_exprs)
        .selectExpr("state", f"inline(array({pair_structs_sql}))")
    )
    correlations_df = correlate(
        pairs_df, "generation", "weather", ["state", "fuel", "lag_months"]
    )
    return correlations_df.where(F.col("pairs") >= MIN_LAGGED_PAIRS)


def compute_yoy_correlation(panel_df: DataFrame, x: str, y: str) -> DataFrame:
    """Correlate the year-over-year changes in two measures for each calendar month."""
    yoy_change_exprs = {
        name: F.col(name) - F.max(name).over(month_range_window(-12, -12))
        for name in (x, y)
    }
    return correlate(
        with_month_number(panel_df).withColumns(yoy_change_exprs), x, y, ["month"]
    )


def compute_spearman_by_year(panel_df: DataFrame, x: str, y: str) -> DataFrame:
    """Compute the Spearman correlation per year and overall (null year). Ties get their average rank.

    Ranks are derived from value counts to avoid sorting a whole year in a single task.
    """
    points_df = materialize(
        panel_df.selectExpr("year", f"{x} AS x", f"{y} AS y").dropna()
    )
    exploded_df = points_df.withColumn("year", F.expr("explode(array(year, NULL))"))
    unpivoted_df = exploded_df.unpivot("year", ["x", "y"], "side", "value")
    ranks_df = compute_value_ranks(unpivoted_df, ["year", "side"], "value")
    for axis in "xy":
        # below - above equals 2 * (rank - mean rank), so the sums that follow need no further centring.
        centred_ranks_df = ranks_df.where(F.col("side") == axis).selectExpr(
            "year", f"value AS {axis}", f"cast(below - above AS double) AS rank_{axis}"
        )
        exploded_df = attach(exploded_df, centred_ranks_df, ["year", axis])
    overall_placeholder_df = panel_df.sparkSession.range(1).selectExpr(
        "cast(NULL AS int) AS year"
    )
    spearman_corr = coefficient(
        "sum(rank_x * rank_y)", "sum(rank_x * rank_x)", "sum(rank_y * rank_y)"
    )
    return (
        exploded_df.unionByName(overall_placeholder_df, allowMissingColumns=True)
        .groupBy("year")
        .agg(F.count("rank_x").alias("pairs"), spearman_corr.alias("rank_coefficient"))
    )


def temperature_price_correlation(
    spark: SparkSession,
    data_dir: str,
    x: str = "avg_temp_f",
    y: str = "price_residential",
    states: Collection[str] | None = None,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Return the yearly correlation between two measures, by default temperature and residential price."""
    return add_correlation_labels(
        correlate(
            read_summary(spark, data_dir, x, y, states=states, years=years),
            x,
            y,
            ["year"],
        )
    )


def correlation_by_state(
    spark: SparkSession, data_dir: str, x: str = "avg_temp_f", y: str = "price"
) -> DataFrame:
    """Return the correlation of temperature and overall price per state, with strength and direction labels."""
    return add_correlation_labels(
        correlate(read_summary(spark, data_dir, x, y), x, y, ["state"])
    )


def correlation_points(
    spark: SparkSession,
    data_dir: str,
    x: str = "avg_temp_f",
    y: str = "price_residential",
) -> DataFrame:
    """Return the points and correlation coefficients for a scatter plot of price against temperature."""
    return build_scatter_points(read_summary(spark, data_dir, x, y), x, y)


def measure_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of the panel's 22 measures for exploratory analysis."""
    return correlation_matrix(read_panel(spark, data_dir), MEASURES)


def weather_generation_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate wind, hydro, solar and gas generation with weather per state, at lags of 0 to 3 months."""
    generation_cols = [f"generation_{fuel}" for fuel in FUEL_WEATHER_COLUMNS]
    return compute_lagged_weather_correlations(
        read_panel(spark, data_dir, *generation_cols, *FUEL_WEATHER_COLUMNS.values())
    )


def season_adjusted_correlation(
    spark: SparkSession,
    data_dir: str,
    x: str = "avg_temp_f",
    y: str = "price_residential",
) -> DataFrame:
    """Correlate year-over-year changes in temperature and price to control for seasonality."""
    return compute_yoy_correlation(read_panel(spark, data_dir, x, y), x, y)


def rank_correlation(
    spark: SparkSession,
    data_dir: str,
    x: str = "avg_temp_f",
    y: str = "price_residential",
) -> DataFrame:
    """Return the Spearman correlation of temperature and residential price, which is robust to outliers."""
    return compute_spearman_by_year(read_panel(spark, data_dir, x, y), x, y)

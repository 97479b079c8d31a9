"""Price levels: means, trends, comparisons and rankings."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.functions.statistics import exact_mean, is_imbalanced, rounded_mean
from gridpanel.operators.joins import attach
from gridpanel.operators.ordered import top_n_rows, compute_value_ranks
from gridpanel.plans.clean import read_clean
from gridpanel.plans.summary import read_panel, read_summary
from gridpanel.schemas import PRICES, SECTOR_COLUMNS
from gridpanel.storage.workspace import materialize


def compute_mean_by_group(
    summary_df: DataFrame, measure: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute a measure's unweighted mean and month count, overall or per group, excluding null group keys."""
    filtered_df = (
        summary_df.dropna(subset=list(group_cols)) if group_cols else summary_df
    )
    return filtered_df.groupBy(*group_cols).agg(
        exact_mean(measure).alias(f"avg_{measure}"), F.count(measure).alias("months")
    )


def compute_trend(
    summary_df: DataFrame,
    measures: Sequence[str],
    grain: Sequence[str] = ("year", "month"),
) -> DataFrame:
    """Average the measures across states per month or year, numbering the points chronologically for a line chart."""
    mean_cols = [f"avg_{measure}" for measure in measures]
    points_df = (
        summary_df.dropna(subset=list(grain))
        .groupBy(*grain)
        .agg(
            *(
                exact_mean(measure).alias(mean_col)
                for measure, mean_col in zip(measures, mean_cols)
            ),
            F.count_distinct("state").alias("num_states"),
        )
    )
    # An unpartitioned window is safe here because there is at most one row per month.
    point_number = F.row_number().over(Window.orderBy(*grain))
    return points_df.select(
        *grain, point_number.alias("point_number"), *mean_cols, "num_states"
    )


def compare_sectors(summary_df: DataFrame) -> DataFrame:
    """Compute the mean price, observation count and state count per customer sector, including those with no prices."""
    sector_cols = SECTOR_COLUMNS.values()
    state_totals_df = summary_df.groupBy("state").agg(
        *(
            F.expr(f"struct(sum({name}) AS total, count({name}) AS months) AS {name}")
            for name in sector_cols
        )
    )
    sector_structs_sql = ", ".join(
        f"""struct('{name.removeprefix("price_")}' AS sector,
                   try_divide(cast(sum({name}.total) AS double), sum({name}.months)) AS avg_price,
                   coalesce(sum({name}.months), 0) AS observations,
                   count_if({name}.months > 0 AND state IS NOT NULL) AS num_states)"""
        for name in sector_cols
    )
    sector_stats_df = state_totals_df.agg(
        F.expr(f"array({sector_structs_sql}) AS sectors")
    ).select(F.inline("sectors"))
    return sector_stats_df.withColumn("imbalanced", is_imbalanced("num_states"))


def rank_states(panel_df: DataFrame, measure: str = "price_residential") -> DataFrame:
    """Rank states by descending mean price within each year, with the positions gained since the previous year."""
    yearly_df = materialize(
        panel_df.where(F.col(measure).isNotNull())
        .groupBy("state", "year")
        .agg(F.count("*").alias("months"), rounded_mean(measure).alias("avg_price"))
    )
    ranks_df = compute_value_ranks(yearly_df, ["year"], "avg_price").selectExpr(
        "year",
        "avg_price",
        "above + 1 AS price_rank",
        "below + equal + above AS num_states",
    )
    previous_year_window = (
        Window.partitionBy("state").orderBy("year").rangeBetween(-1, -1)
    )
    ranked_df = attach(yearly_df, ranks_df, ["year", "avg_price"])
    return ranked_df.withColumn(
        "rank_change",
        F.max("price_rank").over(previous_year_window) - F.col("price_rank"),
    )


def mean_price_by_state_year(
    spark: SparkSession,
    data_dir: str,
    states: Collection[str] | None = None,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Return the mean overall price by state and year, optionally filtered to the given states and years."""
    return compute_mean_by_group(
        read_summary(spark, data_dir, "price", states=states, years=years),
        "price",
        ["state", "year"],
    )


def monthly_price_trend(
    spark: SparkSession, data_dir: str, states: Collection[str] | None = None
) -> DataFrame:
    """Return the monthly trend in mean overall, residential, commercial and industrial prices."""
    measures = ("price", "price_residential", "price_commercial", "price_industrial")
    return compute_trend(
        read_summary(spark, data_dir, *measures, states=states), measures
    )


def sector_price_comparison(
    spark: SparkSession,
    data_dir: str,
    states: Collection[str] | None = None,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Return the mean price per customer sector, flagging imbalanced sample sizes."""
    return compare_sectors(
        read_summary(
            spark, data_dir, *SECTOR_COLUMNS.values(), states=states, years=years
        )
    )


def state_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly state rankings by residential price, with year-over-year rank changes."""
    return rank_states(read_panel(spark, data_dir, "price_residential"))


def top_residential_price_months(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the state-months with the highest residential prices, including overall price and temperature."""
    summary_df = read_summary(
        spark, data_dir, "price_residential", "price", "avg_temp_f"
    )
    sort_keys = (
        F.desc("price_residential"),
        *map(F.asc, ("state", "year", "month", "price")),
    )
    return top_n_rows(
        summary_df.where("price_residential IS NOT NULL"), limit, *sort_keys
    )


def newest_prices(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the latest price records as a data freshness check after a load."""
    prices_df = read_clean(spark, data_dir, PRICES).where("period_date IS NOT NULL")
    sort_keys = (
        F.desc("period"),
        *map(F.asc_nulls_last, ("state", "sectorid", "price")),
    )
    return top_n_rows(
        prices_df.select("period", "state", "sectorid", "price"), count, *sort_keys
    )

"""Generation fuel mix by state and its relationship to prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.functions.fuels import (
    FOSSIL_FUELS,
    RENEWABLE_FUELS,
    fuel_totals,
    sum_fuel_generation,
    has_generation,
    leading_fuel,
)
from gridpanel.functions.statistics import exact_mean, is_imbalanced
from gridpanel.plans.summary import read_panel, read_summary
from gridpanel.schemas import FUELS, GENERATION_MEASURES

# Renewable share thresholds: low is below the first, high is at or above the second.
RENEWABLE_BANDS = (0.2, 0.5)

_TOTAL_TYPE = "decimal(38,3)"


def label_states_by_dominant_fuel(summary_df: DataFrame) -> DataFrame:
    """Label each state with its top fuel by total generation, or ``unknown`` if it has no generation."""
    totals_df = (
        summary_df.where("state IS NOT NULL").groupBy("state").agg(*fuel_totals())
    )
    return totals_df.select(
        "state",
        F.coalesce(leading_fuel(), F.lit("unknown")).alias("generation_profile"),
        F.greatest(*GENERATION_MEASURES).cast(_TOTAL_TYPE).alias("profile_generation"),
        F.when(has_generation(), sum_fuel_generation(*FUELS))
        .cast(_TOTAL_TYPE)
        .alias("total_generation"),
    )


def compare_fuel_profiles(summary_df: DataFrame) -> DataFrame:
    """Compute yearly mean prices, grouping states by their dominant fuel across all years."""
    yearly_df = (
        summary_df.dropna(subset=["state", "year"])
        .groupBy("state", "year")
        .agg(
            F.sum("price").alias("price_total"),
            F.count("*").alias("months"),
            *fuel_totals(),
        )
    )
    # Use a window over each state's few yearly rows to avoid a second scan of the summary.
    state_total_exprs = {
        name: F.sum(name).over(Window.partitionBy("state"))
        for name in GENERATION_MEASURES
    }
    return (
        yearly_df.withColumns(state_total_exprs)
        .groupBy(
            "year",
            F.coalesce(leading_fuel(), F.lit("unknown")).alias("generation_profile"),
        )
        .agg(
            F.expr(
                "cast(sum(price_total) AS double) / sum(months) AS avg_price_cents_per_kwh"
            ),
            F.count("*").alias("num_states"),
        )
        .withColumn("imbalanced", is_imbalanced("num_states", "year"))
    )


def compute_generation_subtotals(panel_df: DataFrame) -> DataFrame:
    """Sum fossil, nuclear and renewable generation by state and year, by state, by year and overall."""
    yearly_df = (
        panel_df.where(has_generation())
        .groupBy("state", "year")
        .agg(F.count("*").alias("months"), *fuel_totals())
    )
    fuel_categories = {
        "fossil": FOSSIL_FUELS,
        "nuclear": ("nuclear",),
        "renewable": RENEWABLE_FUELS,
        "total_generation": FUELS,
    }
    totals_df = yearly_df.cube("state", "year").agg(
        F.expr("elt(grouping_id() + 1, 'state_year', 'state', 'year', 'all') AS level"),
        F.sum("months").alias("months"),
        *(
            F.sum(sum_fuel_generation(*fuels)).cast(_TOTAL_TYPE).alias(category)
            for category, fuels in fuel_categories.items()
        ),
    )
    renewable_share_sql = "IF(total_generation > 0, cast(renewable AS double) / total_generation, NULL) AS renewable_share"
    return totals_df.selectExpr(
        "level", "state", "year", "months", *fuel_categories, renewable_share_sql
    )


def get_dominant_fuel_by_year(panel_df: DataFrame) -> DataFrame:
    """Return the dominant fuel per state and year, the previous year's, and the start year of the current streak."""
    yearly_df = (
        panel_df.where(has_generation()).groupBy("state", "year").agg(*fuel_totals())
    )
    state_window = Window.partitionBy("state").orderBy("year")
    return (
        yearly_df.select("state", "year", leading_fuel().alias("leading_fuel"))
        .withColumn(
            "previous_fuel",
            F.max("leading_fuel").over(state_window.rangeBetween(-1, -1)),
        )
        .withColumn(
            "switched", F.expr("coalesce(previous_fuel != leading_fuel, false)")
        )
        .withColumn(
            "leading_since",
            F.max(F.expr("IF(previous_fuel = leading_fuel, NULL, year)")).over(
                state_window
            ),
        )
    )


def compare_renewable_bands(
    panel_df: DataFrame, thresholds: tuple[float, float] = RENEWABLE_BANDS
) -> DataFrame:
    """Aggregate yearly prices by renewable share band (low, medium, high or unknown), weighting states equally."""
    yearly_df = (
        panel_df.groupBy("state", "year")
        .agg(exact_mean("price").alias("price"), *fuel_totals())
        .withColumns(
            {
                "renewable": sum_fuel_generation(*RENEWABLE_FUELS),
                "total": sum_fuel_generation(*FUELS),
            }
        )
    )
    band = F.expr(f"""CASE WHEN total <= 0 THEN 'unknown'
                           WHEN renewable < {float(thresholds[0])} * total THEN 'low'
                           WHEN renewable < {float(thresholds[1])} * total THEN 'medium'
                           ELSE 'high' END""")
    return (
        yearly_df.groupBy("year", band.alias("band"))
        .agg(
            F.count("*").alias("num_states"),
            F.avg("price").alias("avg_price"),
            F.min("price").alias("lowest_price"),
            F.max("price").alias("highest_price"),
        )
        .withColumn("imbalanced", is_imbalanced("num_states", "year"))
    )


def compute_weighted_prices(panel_df: DataFrame) -> DataFrame:
    """Compute monthly unweighted and generation-weighted mean prices across states with positive generation."""
    generating_df = panel_df.withColumn(
        "generation", sum_fuel_generation(*FUELS).cast("decimal(20,3)")
    ).where("generation > 0")
    return generating_df.groupBy("year", "month").agg(
        F.count("*").alias("num_states"),
        exact_mean("price").alias("avg_price"),
        F.expr(
            "cast(sum(price * generation) AS double) / sum(generation) AS weighted_price"
        ),
    )


def generation_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's dominant fuel across all years, with that fuel's generation and the state total."""
    return label_states_by_dominant_fuel(
        read_summary(spark, data_dir, *GENERATION_MEASURES)
    )


def price_by_generation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly mean prices and state counts by dominant fuel."""
    return compare_fuel_profiles(
        read_summary(spark, data_dir, "price", *GENERATION_MEASURES)
    )


def generation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of fossil, nuclear and renewable generation by state and year."""
    return compute_generation_subtotals(
        read_panel(spark, data_dir, *GENERATION_MEASURES)
    )


def leading_fuel_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's dominant fuel per year, flagging the years in which it changed."""
    return get_dominant_fuel_by_year(read_panel(spark, data_dir, *GENERATION_MEASURES))


def price_by_renewable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly price statistics and state counts by renewable share band."""
    return compare_renewable_bands(
        read_panel(spark, data_dir, "price", *GENERATION_MEASURES)
    )


def generation_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean price per kWh, weighted by each state's generation."""
    return compute_weighted_prices(
        read_panel(spark, data_dir, "price", *GENERATION_MEASURES)
    )

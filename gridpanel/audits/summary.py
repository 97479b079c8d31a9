"""Audits of the summary for duplicate keys, missing months and completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.operators.joins import union_all
from gridpanel.operators.keys import repeated_keys
from gridpanel.plans.clean import read_clean
from gridpanel.plans.summary import (
    HAS_MONTH_KEY,
    is_summary_fuel,
    read_panel,
    read_summary,
)
from gridpanel.plans.weather import read_readings
from gridpanel.schemas import (
    GENERATION,
    MEASURES,
    MONTH_KEY,
    OVERALL_PRICE_SECTOR,
    PRICES,
    SECTOR_COLUMNS,
)
from gridpanel.storage.workspace import materialize


def find_months_without_overall_price(
    prices: DataFrame, readings: DataFrame, generation: DataFrame
) -> DataFrame:
    """Return state-months with sector prices, weather or generation but no overall price to build a summary row."""
    sector_prices = prices.where(
        F.col("sectorid").isin(OVERALL_PRICE_SECTOR, *SECTOR_COLUMNS)
    )
    source_keys = union_all(
        [
            sector_prices.selectExpr(
                *MONTH_KEY,
                f"IF(sectorid = '{OVERALL_PRICE_SECTOR}', 'price', 'sector_price') AS kind",
            ),
            readings.selectExpr(
                "state",
                "year(date) AS year",
                "month(date) AS month",
                "'weather' AS kind",
            ),
            generation.where(is_summary_fuel()).selectExpr(
                *MONTH_KEY, "'generation' AS kind"
            ),
        ]
    )
    sources = ("price", "sector_price", "weather", "generation")
    flags = [
        F.expr(f"bool_or(kind = '{source}') AS has_{source}") for source in sources
    ]
    return (
        source_keys.where(HAS_MONTH_KEY)
        .groupBy(*MONTH_KEY)
        .agg(*flags)
        .where("NOT has_price")
        .drop("has_price")
    )


def profile_measures(summary: DataFrame) -> DataFrame:
    """Return the number of rows and states with non-null values, and the value range, per year and measure."""
    # Aggregate to one row per state and year before exploding to one row per measure.
    profiles = ", ".join(
        f"named_struct('measure', '{name}', 'filled', count({name}), "
        f"'lowest', cast(min({name}) AS decimal(25,3)), 'highest', cast(max({name}) AS decimal(25,3)))"
        for name in MEASURES
    )
    per_state = summary.groupBy("year", "state").agg(
        F.count("*").alias("rows"), F.expr(f"array({profiles}) AS all")
    )
    return (
        per_state.select("year", "state", "rows", F.inline_outer("all"))
        .groupBy("year", "measure")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.sum("filled").alias("filled_rows"),
            F.expr("count_if(filled > 0 AND state IS NOT NULL) AS states_filled"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )


def compute_feed_freshness(
    prices: DataFrame, readings: DataFrame, generation: DataFrame
) -> DataFrame:
    """Return the latest month with summary input per feed and state, and its lag behind the feed's latest month."""
    dates_by_feed = {
        "prices": prices.where(F.col("sectorid") == OVERALL_PRICE_SECTOR).select(
            "state", "period_date"
        ),
        "generation": generation.where(is_summary_fuel()).select(
            "state", "period_date"
        ),
        "weather": readings.where("value IS NOT NULL").select("state", "date"),
    }
    dates = union_all(
        df.toDF("state", "day").withColumn("feed", F.lit(feed))
        for feed, df in dates_by_feed.items()
    )
    latest = materialize(
        dates.dropna()
        .groupBy("feed", "state")
        .agg(F.trunc(F.max("day"), "month").alias("latest"))
    )
    latest_per_feed = latest.groupBy("feed").agg(F.max("latest").alias("newest"))
    return latest.join(F.broadcast(latest_per_feed), "feed").selectExpr(
        "feed",
        "state",
        "latest AS latest_month",
        "cast(months_between(newest, latest) AS int) AS months_behind",
    )


def find_prices_outside_sector_range(panel: DataFrame) -> DataFrame:
    """Return months whose overall price, a weighted mean of the sector prices, falls outside their range.

    Months missing any of the three major sectors are excluded because the missing price could explain the mismatch.
    """
    sectors = SECTOR_COLUMNS.values()
    return (
        panel.dropna(
            subset=["price_residential", "price_commercial", "price_industrial"]
        )
        .withColumns(
            {
                "lowest_sector_price": F.least(*sectors),
                "highest_sector_price": F.greatest(*sectors),
            }
        )
        .where("price NOT BETWEEN lowest_sector_price AND highest_sector_price")
        .select(*MONTH_KEY, "price", "lowest_sector_price", "highest_sector_price")
    )


def summary_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find state-months with duplicate summary rows. The result is empty for a valid summary."""
    return repeated_keys(
        read_summary(spark, data_dir, "price"),
        MONTH_KEY,
        F.count_distinct("price").alias("distinct_prices"),
        F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
    )


def months_lost_by_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find state-months dropped from the summary only because their overall price is missing."""
    return find_months_without_overall_price(
        read_clean(spark, data_dir, PRICES),
        read_readings(spark, data_dir),
        read_clean(spark, data_dir, GENERATION),
    )


def summary_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the summary's non-null counts and value ranges per year and measure."""
    return profile_measures(read_summary(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed lag per state. A stale feed leaves the state's latest summary rows incomplete."""
    return compute_feed_freshness(
        read_clean(spark, data_dir, PRICES),
        read_readings(spark, data_dir),
        read_clean(spark, data_dir, GENERATION),
    )


def inconsistent_overall_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overall prices that cannot be a weighted mean of the same month's sector prices."""
    return find_prices_outside_sector_range(
        read_panel(spark, data_dir, "price", *SECTOR_COLUMNS.values())
    )

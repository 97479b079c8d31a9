"""Time series analysis of state prices: changes, seasonality, trends and spikes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.functions.dates import month_range_window, with_month_number
from gridpanel.functions.slopes import median_slope
from gridpanel.functions.statistics import array_median
from gridpanel.plans.summary import read_panel
from gridpanel.schemas import MONTH_KEY

SPIKE_FACTOR = 1.25
# Months on each side of the spike detection window. Also the minimum total number of neighbouring prices required.
SPIKE_WINDOW_RADIUS_MONTHS = 6


def with_price_changes(panel_df: DataFrame) -> DataFrame:
    """Add month-over-month and year-over-year price changes and the trailing 12-month mean."""
    trailing_window = month_range_window(-11, 0)
    lagged_df = with_month_number(panel_df).withColumns(
        {
            "month_ago": F.max("price").over(month_range_window(-1, -1)),
            "year_ago": F.max("price").over(month_range_window(-12, -12)),
            "trailing_months": F.count("price").over(trailing_window),
            "trailing_total": F.sum("price").over(trailing_window),
        }
    )
    return lagged_df.selectExpr(
        *panel_df.columns,
        "price - month_ago AS month_change",
        "price - year_ago AS year_change",
        "IF(year_ago > 0, 100 * cast(price - year_ago AS double) / year_ago, NULL) AS year_change_pct",
        "trailing_months",
        "cast(trailing_total AS double) / trailing_months AS trailing_avg_price",
    )


def compute_seasonal_indexes(
    panel_df: DataFrame, measure: str = "price_residential"
) -> DataFrame:
    """Average the ratio of price to yearly mean by state and calendar month, over years with 12 positive prices."""
    state_year_window = Window.partitionBy("state", "year")
    yearly_mean = F.sum(measure).over(state_year_window).cast("double") / 12
    return (
        panel_df.where(F.col(measure) > 0)
        .repartition("state")
        .withColumns(
            {
                "months": F.count("*").over(state_year_window),
                "ratio": F.col(measure) / yearly_mean,
            }
        )
        .where("months = 12")
        .groupBy("state", "month")
        .agg(
            F.count("*").alias("years"),
            F.avg("ratio").alias("seasonal_index"),
            F.min("ratio").alias("lowest_ratio"),
            F.max("ratio").alias("highest_ratio"),
        )
    )


def compute_annual_price_slopes(panel_df: DataFrame) -> DataFrame:
    """Estimate each state's annual price trend as a least-squares slope and an outlier-robust median slope."""
    series_df = (
        with_month_number(panel_df)
        .withColumn("hundredths", F.expr("cast(price * 100 AS bigint)"))
        .groupBy("state")
        .agg(
            F.count("*").alias("months"),
            F.try_divide(
                _scaled_time_covariance("hundredths"),
                _scaled_time_covariance("month_number"),
            ).alias("slope"),
            F.expr(
                "sort_array(collect_list(struct(month_number, hundredths))) AS points"
            ),
        )
    )
    # Convert both slopes from hundredths of a cent per month to cents per year.
    return series_df.select(
        "state",
        "months",
        (F.col("slope") * 12 / 100).alias("slope"),
        (median_slope("points.month_number", "points.hundredths") * 12 / 100).alias(
            "median_slope"
        ),
    )


def _scaled_time_covariance(value_col: str) -> Column:
    """Return an integer column's covariance with time, scaled by n^2. Decimal sums give exactly 0 for a constant."""
    decimal_sql = f"cast({value_col} AS decimal(12,0))"
    return F.expr(
        f"double(count(*) * sum({decimal_sql} * month_number) - sum({decimal_sql}) * sum(month_number))"
    )


def detect_price_spikes(panel_df: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Return the panel rows whose price is at least ``factor`` times the median of the surrounding months."""
    preceding_prices = F.collect_list("price").over(
        month_range_window(-SPIKE_WINDOW_RADIUS_MONTHS, -1)
    )
    following_prices = F.collect_list("price").over(
        month_range_window(1, SPIKE_WINDOW_RADIUS_MONTHS)
    )
    passthrough_cols = [
        name for name in panel_df.columns if name not in (*MONTH_KEY, "price")
    ]
    return (
        with_month_number(panel_df)
        .withColumn(
            "around", F.sort_array(F.concat(preceding_prices, following_prices))
        )
        .withColumn("neighbours", F.size("around"))
        .withColumn("typical_price", array_median("around").cast("decimal(11,3)"))
        .where(
            f"neighbours >= {SPIKE_WINDOW_RADIUS_MONTHS} AND typical_price > 0 AND price >= {float(factor)} * typical_price"
        )
        .select(*MONTH_KEY, "price", "typical_price", "neighbours", *passthrough_cols)
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly prices with month-over-month and year-over-year changes and the trailing 12-month mean."""
    return with_price_changes(read_panel(spark, data_dir, "price"))


def price_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's seasonal indexes: residential price by calendar month relative to the yearly mean."""
    return compute_seasonal_indexes(read_panel(spark, data_dir, "price_residential"))


def price_trend_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares and median slopes of each state's overall price, in cents per kWh per year."""
    return compute_annual_price_slopes(read_panel(spark, data_dir, "price"))


def price_spikes(
    spark: SparkSession, data_dir: str, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Return prices far above the median of the surrounding 12 months, with the month's temperature extremes."""
    return detect_price_spikes(
        read_panel(spark, data_dir, "price", "highest_temp_f", "lowest_temp_f"), factor
    )

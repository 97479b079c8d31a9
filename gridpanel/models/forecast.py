"""Forecast each state's overall price six months ahead.

Log price is modelled as a state level plus seasonality plus drift. Drift and seasonality are pooled across
states, and a state's own seasonality gets more weight as its history grows. The level is the median of recent
months, so a spike at the end of a series does not carry into the forecast.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.functions.dates import with_month_number
from gridpanel.functions.statistics import array_median, clip
from gridpanel.models.evaluation import hold_out_latest, report_errors
from gridpanel.plans.summary import read_panel
from gridpanel.storage.tables import Warehouse
from gridpanel.storage.workspace import materialize

HORIZON_MONTHS = 6
MIN_HISTORY_MONTHS = 18
LEVEL_MONTHS = 12
# Weight of the pooled seasonality, in equivalent years of a state's own history.
COMMON_SEASON_YEARS = 3
# Larger log differences are treated as outliers rather than seasonality or drift, and are clipped.
MAX_EFFECT = 0.2


def forecast_prices(panel: DataFrame) -> DataFrame:
    """Forecast each state's held-out latest months (``backtest``) and the months that follow them (``future``)."""
    features = materialize(_with_effects(_build_timelines(panel)))
    pooled_effects = (
        features.groupBy("kind", "month")
        .agg(
            F.avg("deviation").alias("common_season"),
            F.avg("yearly_change").alias("yearly_change"),
        )
        .withColumn(
            "drift", F.avg("yearly_change").over(Window.partitionBy("kind")) / 12
        )
        .drop("yearly_change")
        .fillna(0.0)
    )
    month_window = Window.partitionBy("state", "kind", "month")
    state_seasonality = F.sum(F.expr("coalesce(deviation - common_season, 0)")).over(
        month_window
    ) / (F.count("deviation").over(month_window) + COMMON_SEASON_YEARS)
    trend = clip(F.expr("drift * (month_number - last_known.month_number)"), 1)
    # The broadcast has at most 24 rows: 2 forecast kinds x 12 months.
    with_components = (
        features.join(F.broadcast(pooled_effects), ["kind", "month"])
        .repartition("state")
        .withColumn("shape", F.col("common_season") + state_seasonality + trend)
    )
    state_levels = with_components.groupBy("state", "kind").agg(
        F.expr(
            f"median(log_price - shape) FILTER (WHERE age <= {LEVEL_MONTHS}) AS level"
        ),
        F.expr("max(last_known.price) AS baseline_price"),
        F.expr(
            "collect_list(struct(month_number, month, price, shape)) FILTER (WHERE age < 1) AS targets"
        ),
    )
    return state_levels.select("*", F.inline("targets")).selectExpr(
        "state",
        "cast(month_number div 12 AS int) AS year",
        "month",
        "kind",
        "price",
        "baseline_price",
        "coalesce(round(exp(level + shape), 6), cast(baseline_price AS double)) AS forecast_price",
    )


def _build_timelines(panel: DataFrame) -> DataFrame:
    """Build a monthly time series per state and forecast kind, where the target months have an ``age`` below 1.

    To prevent leakage, target months have a null ``log_price``, the model's only price input.
    """
    months = with_month_number(
        hold_out_latest(panel, str(HORIZON_MONTHS), MIN_HISTORY_MONTHS)
    )
    has_min_history = f"state_months >= {MIN_HISTORY_MONTHS}"
    explode_sql = f"""inline(concat(
        array(struct('backtest' AS kind, 0 AS ahead, recency - IF({has_min_history}, {HORIZON_MONTHS}, 0) AS age)),
        transform(sequence(0, IF({has_min_history} AND recency = 1, {HORIZON_MONTHS}, 0)),
                  step -> struct('future' AS kind, step AS ahead, recency - step AS age))))"""
    return months.selectExpr("state", "month_number", "price", explode_sql).selectExpr(
        "state",
        "kind",
        "age",
        "month_number + ahead AS month_number",
        "(month_number + ahead) % 12 + 1 AS month",
        "IF(ahead = 0, price, NULL) AS price",
        "IF(age >= 1 AND price > 0, ln(price), NULL) AS log_price",
    )


def _with_effects(timelines: DataFrame) -> DataFrame:
    """Add the deviation from a centred rolling median, the year-over-year change and the last observation."""
    series_window = Window.partitionBy("state", "kind").orderBy("month_number")
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windowed = timelines.withColumns(
        {
            "around": F.sort_array(
                F.collect_list("log_price").over(series_window.rangeBetween(-6, 6))
            ),
            "year_ago": F.max("log_price").over(series_window.rangeBetween(-12, -12)),
            "last_known": F.max(
                F.expr("IF(age = 1, struct(month_number, price), NULL)")
            ).over(full_window),
        }
    )
    deviation = clip(F.col("log_price") - array_median("around"), MAX_EFFECT)
    return windowed.select(
        *timelines.columns,
        "last_known",
        F.when(F.size("around") >= 9, deviation).alias("deviation"),
        clip(F.expr("log_price - year_ago"), MAX_EFFECT).alias("yearly_change"),
    )


def price_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``price_forecasts`` with six-month forecasts per state and a backtest against a last-price baseline."""
    warehouse = Warehouse(spark, output_dir)
    forecasts = warehouse.store(
        "price_forecasts", forecast_prices(read_panel(spark, data_dir, "price"))
    )
    report_errors(
        warehouse.table("price_forecast_errors"),
        forecasts,
        "price",
        ["forecast_price", "baseline_price"],
    )
    return forecasts

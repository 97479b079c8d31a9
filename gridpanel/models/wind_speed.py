"""Impute missing daily wind speeds, which the daily table zero-fills, biasing monthly means downward.

Daily wind speed is modelled as the state mean plus a weighted sum of the mean deviations for the adjacent days, the
rest of the month, and that calendar month across years. The weights are fitted on leave-one-out features.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gridpanel.audits.weather import WeatherBounds
from gridpanel.concurrency import run_concurrently
from gridpanel.functions.dates import with_year_and_month
from gridpanel.models.evaluation import report_errors
from gridpanel.models.linear import LinearModel, fit_least_squares
from gridpanel.plans.weather import aggregate_daily_weather, read_readings
from gridpanel.storage.tables import Warehouse
from gridpanel.storage.workspace import measure

# Readings whose day of month is a multiple of this are held out for evaluation.
HOLDOUT_INTERVAL = 5
# Target rows per task, regardless of the number of states, because a task sorts its rows once per window.
DAYS_PER_TASK = 250_000


def _leave_one_out_mean(window: WindowSpec) -> Column:
    """Return the window's mean ``excess`` excluding the current row, shrunk towards 0 for small samples."""
    total = F.coalesce(F.sum("excess").over(window), F.lit(0.0)) - F.expr(
        "coalesce(excess, 0)"
    )
    return total / (F.count("excess").over(window) + F.expr("IF(excess IS NULL, 1, 0)"))


def _repartition_by_state(daily_df: DataFrame) -> DataFrame:
    """Repartition dated wind speeds by state, scaling partitions with row count. One row per state and day bounds skew."""
    wind_df, metrics = measure(
        daily_df.where("date IS NOT NULL").select("state", "date", "wind_speed_avg_mph")
    )
    num_partitions = max(
        daily_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(metrics["rows"] / DAYS_PER_TASK),
    )
    return with_year_and_month(wind_df.repartition(num_partitions, "state"), "date")


def estimate_wind_speeds(daily_df: DataFrame) -> tuple[LinearModel, DataFrame]:
    """Estimate wind speeds for missing and holdout days. The input wind speeds must not be zero-filled."""
    state_window = Window.partitionBy("state")
    features = {
        "adjacent_days": _leave_one_out_mean(
            state_window.orderBy("day_number").rangeBetween(-1, 1)
        ),
        "rest_of_month": _leave_one_out_mean(
            Window.partitionBy("state", "month", "year")
        ),
        "time_of_year": _leave_one_out_mean(Window.partitionBy("state", "month")),
    }
    examples_df, global_stats = measure(
        _repartition_by_state(daily_df).selectExpr(
            "state",
            "date",
            "year",
            "month",
            "unix_date(date) AS day_number",
            "wind_speed_avg_mph AS measured_mph",
            f"IF(day(date) % {HOLDOUT_INTERVAL} = 0, NULL, cast(wind_speed_avg_mph * 100 AS bigint)) AS known",
        )
        # Speeds are in integer hundredths, so sums are exact and independent of order.
        .withColumn(
            "credible",
            F.expr(
                f"IF(known BETWEEN 0 AND {100 * WeatherBounds.wind_mph}, known, NULL)"
            ),
        )
        .withColumns(
            {
                "state_mean": F.avg("known").over(state_window) / 100,
                "usual": F.avg("credible").over(state_window) / 100,
            }
        )
        .withColumn("excess", F.expr("credible / 100 - usual"))
        .withColumns(features)
        .select(
            "state",
            "date",
            "measured_mph",
            "known",
            "credible",
            "state_mean",
            "usual",
            "excess",
            *features,
        ),
        mean=F.avg("known") / 100,
        usual=F.avg("credible") / 100,
    )
    model = fit_least_squares(
        examples_df.where("excess IS NOT NULL"), list(features), "excess"
    )
    baseline = F.coalesce("state_mean", F.lit(global_stats["mean"]))
    estimate = F.coalesce(
        F.coalesce("usual", F.lit(global_stats["usual"])) + model.predict(), baseline
    )
    return model, examples_df.where("known IS NULL").select(
        "state",
        "date",
        F.expr("IF(measured_mph IS NULL, 'missing', 'held_out') AS kind"),
        "measured_mph",
        baseline.alias("baseline_mph"),
        F.when(estimate < 0, 0.0)
        .otherwise(F.round(estimate, 6))
        .alias("estimated_mph"),
    )


def impute_wind_speed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute wind speeds for missing and holdout days; save the model and its error metrics."""
    model, scored_df = estimate_wind_speeds(
        aggregate_daily_weather(read_readings(spark, data_dir), zero_filled=())
    )
    warehouse = Warehouse(spark, output_dir)
    prediction_cols = ["estimated_mph", "baseline_mph"]
    run_concurrently(
        spark,
        lambda: model.store(warehouse.table("wind_speed_coefficients")),
        lambda: report_errors(
            warehouse.table("wind_speed_errors"),
            scored_df,
            "measured_mph",
            prediction_cols,
        ),
    )
    return scored_df

"""Estimate monthly wind generation from weather data, which is available weeks before generation data.

Capacity differs between states by orders of magnitude, so a single pooled model is fitted on generation and
wind speed *normalized by each state's median*. A per-state bias correction from recent residuals then
accounts for added or retired capacity.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.concurrency import run_concurrently
from gridpanel.functions.dates import with_month_number
from gridpanel.functions.statistics import clip
from gridpanel.models.evaluation import hold_out_latest, report_errors
from gridpanel.models.linear import LinearModel, fit_least_squares
from gridpanel.plans.summary import read_panel
from gridpanel.schemas import MONTH_KEY
from gridpanel.storage.tables import Warehouse
from gridpanel.storage.workspace import materialize

MIN_EXAMPLES = 8
RECENT_MONTHS = 9
# A monthly mean wind speed below half or above twice the state median indicates faulty or imputed readings.
MAX_WIND_RATIO = 2

_HOLDOUT_COUNT_SQL = "state_months div 4"


def _build_features() -> dict[str, Column]:
    log_wind_ratio = "ln(avg_wind_speed_mph / usual_wind)"
    return {
        "relative_wind": F.expr(
            f"IF(abs({log_wind_ratio}) < ln({MAX_WIND_RATIO}), {log_wind_ratio}, 0)"
        ),
        "season_sine": F.expr("sin(month * pi() / 6)"),
        "season_cosine": F.expr("cos(month * pi() / 6)"),
        "years_on": clip(F.expr("(month_number - middle_month) / 12"), 10),
    }


def estimate_wind_generation(panel: DataFrame) -> tuple[LinearModel, DataFrame]:
    """Hold out the latest 25% of each state's months, fit the model on the rest, and score the holdout set."""
    state_window = Window.partitionBy("state")

    def mask_holdout(name: str) -> Column:
        return F.expr(f"IF(held_out, NULL, {name})")

    valid_df = panel.where("generation_wind > 0 AND avg_wind_speed_mph > 0")
    train_generation = mask_holdout("generation_wind")
    features = _build_features()
    examples_df = materialize(
        with_month_number(hold_out_latest(valid_df, _HOLDOUT_COUNT_SQL, MIN_EXAMPLES))
        .withColumns(
            {
                "baseline_generation": F.sum(train_generation)
                .over(state_window)
                .cast("double")
                / F.count(train_generation).over(state_window),
                "usual_generation": F.median(train_generation).over(state_window),
                "usual_wind": F.median(mask_holdout("avg_wind_speed_mph")).over(
                    state_window
                ),
                "middle_month": F.avg(mask_holdout("month_number")).over(state_window),
            }
        )
        .withColumns(
            {
                "label": clip(F.expr("ln(generation_wind / usual_generation)"), 2),
                **features,
            }
        )
    )
    model = fit_least_squares(
        examples_df.where("NOT held_out"), list(features), "label"
    )
    is_recent_train = F.expr(
        f"NOT held_out AND recency <= {_HOLDOUT_COUNT_SQL} + {RECENT_MONTHS}"
    )
    bias_correction = F.median(
        F.when(is_recent_train, F.col("label") - model.predict())
    ).over(state_window)
    predicted = F.col("usual_generation") * F.exp(
        clip(model.predict() + F.col("correction"), 3)
    )
    holdout_df = examples_df.withColumn("correction", bias_correction).where("held_out")
    return model, holdout_df.select(
        *MONTH_KEY,
        "generation_wind",
        "baseline_generation",
        F.round(predicted, 6).alias("predicted_generation"),
    )


def wind_generation_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate wind generation from wind speed for the holdout months; save the model and its error metrics."""
    model, scored_df = estimate_wind_generation(
        read_panel(spark, data_dir, "generation_wind", "avg_wind_speed_mph")
    )
    warehouse = Warehouse(spark, output_dir)
    prediction_cols = ["predicted_generation", "baseline_generation"]
    run_concurrently(
        spark,
        lambda: model.store(warehouse.table("wind_generation_coefficients")),
        lambda: report_errors(
            warehouse.table("wind_generation_errors"),
            scored_df,
            "generation_wind",
            prediction_cols,
        ),
    )
    return scored_df

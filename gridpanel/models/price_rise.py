"""Predict the probability that a state's price rises in a month, using only data available before that month."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.analytics.temperature import BASE_TEMPERATURE_F
from gridpanel.concurrency import run_concurrently
from gridpanel.functions.dates import month_range_window, with_month_number
from gridpanel.functions.fuels import sum_fuel_generation
from gridpanel.functions.statistics import array_median, clip
from gridpanel.models.evaluation import hold_out_latest, report_errors
from gridpanel.models.linear import LinearModel, fit_logistic
from gridpanel.plans.summary import read_panel
from gridpanel.schemas import FUELS, GENERATION_MEASURES, MONTH_KEY
from gridpanel.storage.tables import Warehouse
from gridpanel.storage.workspace import measure

HOLDOUT_MONTHS = 6
MIN_EXAMPLES = 12


def _add_lag_features(panel: DataFrame) -> DataFrame:
    """Add lag features and the label ``rose``. To avoid leakage, no model feature uses the current row's measures."""
    prev_month_window = month_range_window(-1, -1)
    prior_years_window = (
        Window.partitionBy("state", "month")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gas_share = F.try_divide(
        sum_fuel_generation("natural_gas").cast("double"), sum_fuel_generation(*FUELS)
    )
    return (
        with_month_number(panel)
        .withColumns(
            {
                "last_price": F.max("price").over(prev_month_window),
                "last_year": F.sort_array(
                    F.collect_list(F.col("price").cast("double")).over(
                        month_range_window(-12, -1)
                    )
                ),
                "last_temperature": F.max(F.col("avg_temp_f").cast("double")).over(
                    prev_month_window
                ),
                "last_gas_share": F.max(gas_share).over(prev_month_window),
            }
        )
        .withColumn(
            "move",
            clip(
                F.expr(
                    "try_divide(cast(price - last_price AS double), abs(last_price))"
                ),
                0.1,
            ),
        )
        .withColumns(
            {
                "last_move": F.max("move").over(prev_month_window),
                "usual_move": F.sum("move").over(prior_years_window)
                / (F.count("move").over(prior_years_window) + 1),
                "rose": F.expr("price > last_price"),
            }
        )
    )


def _build_features() -> dict[str, Column]:
    lag_features = {
        "move_last_month": F.col("last_move"),
        "move_in_earlier_years": F.col("usual_move"),
        "above_yearly_median": clip(
            F.try_divide("last_price", array_median("last_year")) - 1, 0.15
        ),
        "discomfort_last_month": F.abs(
            clip(F.col("last_temperature") - BASE_TEMPERATURE_F, 60)
        ),
        "gas_share_last_month": clip(F.col("last_gas_share"), 1),
    }
    month_dummies = {
        f"in_month_{month}": F.expr(f"IF(month = {month}, 1D, 0D)")
        for month in range(2, 13)
    }
    return {
        name: F.coalesce(feature, F.lit(0.0)) for name, feature in lag_features.items()
    } | month_dummies


def predict_rises(panel: DataFrame) -> tuple[LinearModel, DataFrame]:
    """Hold out each state's latest months, fit a logistic model on the rest, and score the holdout set."""
    features = _build_features()
    labelled_df = (
        _add_lag_features(panel).where("rose IS NOT NULL").withColumns(features)
    )
    examples_df, metrics = measure(
        hold_out_latest(
            labelled_df.select(*MONTH_KEY, "rose", *features),
            str(HOLDOUT_MONTHS),
            MIN_EXAMPLES,
        ),
        base_rate=F.expr("avg(IF(held_out, NULL, cast(rose AS int)))"),
    )
    train_df = examples_df.where("NOT held_out")
    model = (
        fit_logistic(train_df, list(features), "rose")
        if metrics["rows"]
        else LinearModel({})
    )
    return model, examples_df.where("held_out").select(
        *MONTH_KEY,
        "rose",
        F.lit(metrics["base_rate"]).cast("double").alias("base_rate"),
        model.probability().alias("rise_probability"),
    )


def price_rise_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict price rise probabilities for each state's latest six months; save the model and its error metrics."""
    model, scored_df = predict_rises(
        read_panel(spark, data_dir, "price", "avg_temp_f", *GENERATION_MEASURES)
    )
    warehouse = Warehouse(spark, output_dir)
    run_concurrently(
        spark,
        lambda: model.store(warehouse.table("price_rise_coefficients")),
        lambda: report_errors(
            warehouse.table("price_rise_errors"),
            scored_df,
            "rose",
            ["rise_probability", "base_rate"],
        ),
    )
    return scored_df

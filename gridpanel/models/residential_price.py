"""Linear regression of residential price on temperature, fuel mix and a time trend."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.analytics.temperature import BASE_TEMPERATURE_F
from gridpanel.concurrency import run_concurrently
from gridpanel.functions.fuels import RENEWABLE_FUELS, sum_fuel_generation
from gridpanel.models.evaluation import report_errors
from gridpanel.models.linear import LinearModel, fit_least_squares
from gridpanel.plans.summary import read_panel
from gridpanel.schemas import FUELS, GENERATION_MEASURES, MONTH_KEY
from gridpanel.storage.tables import Warehouse
from gridpanel.storage.workspace import materialize


def build_price_features() -> dict[str, Column]:
    """Build the feature expressions. Assumes panel rows have a temperature and positive total generation."""

    def fuel_share(*fuels: str) -> Column:
        return sum_fuel_generation(*fuels).cast("double") / sum_fuel_generation(*FUELS)

    return {
        "degrees_below_comfort": F.expr(
            f"cast(greatest({BASE_TEMPERATURE_F} - avg_temp_f, 0) AS double)"
        ),
        "degrees_above_comfort": F.expr(
            f"cast(greatest(avg_temp_f - {BASE_TEMPERATURE_F}, 0) AS double)"
        ),
        "natural_gas_share": fuel_share("natural_gas"),
        "coal_share": fuel_share("coal"),
        "renewable_share": fuel_share(*RENEWABLE_FUELS),
        "months_since_2020": F.expr("cast((year - 2020) * 12 + month - 1 AS double)"),
    }


def fit_and_score_prices(
    panel: DataFrame, last_training_year: int
) -> tuple[LinearModel, DataFrame]:
    """Fit the model on data through ``last_training_year``, and score every row that has the required features."""
    features = build_price_features()
    examples_df = materialize(
        panel.where(
            F.col("avg_temp_f").isNotNull() & (sum_fuel_generation(*FUELS) > 0)
        ).select(
            *MONTH_KEY,
            (
                F.col("price_residential").isNotNull()
                & (F.col("year") <= last_training_year)
            ).alias("training"),
            "price_residential",
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    train_df = examples_df.where("training").withColumn(
        "label", F.col("price_residential").cast("double")
    )
    model = fit_least_squares(train_df, list(features), "label")
    return model, examples_df.withColumn("predicted_price", model.predict()).drop(
        *features
    )


def residential_price_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_training_year: int = 2024,
) -> DataFrame:
    """Regress residential prices on temperature, fuel mix and time; save the coefficients and error metrics."""
    panel = read_panel(
        spark, data_dir, "price_residential", "avg_temp_f", *GENERATION_MEASURES
    )
    model, scored_df = fit_and_score_prices(panel, last_training_year)
    warehouse = Warehouse(spark, output_dir)
    errors_table = warehouse.table("residential_price_errors")
    subset_sql = "IF(training, 'training', 'later')"
    run_concurrently(
        spark,
        lambda: model.store(warehouse.table("residential_price_coefficients")),
        lambda: report_errors(
            errors_table,
            scored_df,
            "price_residential",
            ["predicted_price"],
            subset_sql,
        ),
    )
    return scored_df

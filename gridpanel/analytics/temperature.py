"""Temperature analytics and their relationship to demand and prices.

Daily weather has one row per state and day, so per-state window partitions are bounded by the date range.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.functions.dates import with_year_and_month
from gridpanel.functions.statistics import exact_mean, is_imbalanced
from gridpanel.operators.ordered import ranked_median, compute_value_ranks
from gridpanel.operators.spells import merge_date_ranges
from gridpanel.plans.summary import read_panel
from gridpanel.plans.weather import read_daily_temperatures
from gridpanel.schemas import MONTH_KEY
from gridpanel.storage.workspace import materialize

# Degree-day base: buildings are heated below this daily mean and cooled above it.
BASE_TEMPERATURE_F = 65
MIN_SPELL_DAYS = 3
BAND_WIDTH_F = 10
MIN_REGRESSION_MONTHS = 12


def _filter_days_with_temperature(daily_df: DataFrame) -> DataFrame:
    return daily_df.where("date IS NOT NULL AND temperature_avg_f IS NOT NULL")


def compute_monthly_degree_days(
    daily_df: DataFrame, base_f: float = BASE_TEMPERATURE_F
) -> DataFrame:
    """Sum heating and cooling degree days per state and month, relative to ``base_f``."""
    deviation_sql = f"temperature_avg_f - {float(base_f)}"
    return (
        _filter_days_with_temperature(daily_df)
        .groupBy(*MONTH_KEY)
        .agg(
            F.count("*").alias("days"),
            F.expr(
                f"cast(sum(greatest(-({deviation_sql}), 0)) AS decimal(20,2)) AS heating_degree_days"
            ),
            F.expr(
                f"cast(sum(greatest({deviation_sql}, 0)) AS decimal(20,2)) AS cooling_degree_days"
            ),
        )
    )


def fit_degree_day_regression(
    monthly_df: DataFrame, measure: str, fewest_months: int = MIN_REGRESSION_MONTHS
) -> DataFrame:
    """Fit a per-state least-squares regression of a measure on each month's heating and cooling degrees per day.

    ``base_level`` is the intercept: the fitted value at the base temperature. Coefficients are null if a state has
    fewer than ``fewest_months`` months, or if the predictors are collinear or constant (e.g. it never needs cooling).
    """
    observations_df = monthly_df.where(f"{measure} IS NOT NULL").selectExpr(
        "state",
        f"cast({measure} AS double) AS y",
        "cast(heating_degree_days AS double) / days AS h",
        "cast(cooling_degree_days AS double) / days AS c",
    )
    moments_df = observations_df.groupBy("state").agg(
        F.count("*").alias("months"),
        *(F.avg(name).alias(name) for name in ("y", "h", "c")),
        *(F.covar_pop(*pair).alias(pair) for pair in ("hh", "cc", "hc", "hy", "cy")),
    )
    determinant = f"IF(months >= {int(fewest_months)} AND hh * cc - hc * hc > 1e-9 * hh * cc, hh * cc - hc * hc, NULL)"
    return moments_df.selectExpr(
        "state",
        "months",
        f"(hy * cc - cy * hc) / {determinant} AS per_heating_degree",
        f"(cy * hh - hy * hc) / {determinant} AS per_cooling_degree",
        "y - per_heating_degree * h - per_cooling_degree * c AS base_level",
    )


def compute_temperature_anomalies(daily_df: DataFrame) -> DataFrame:
    """Compare each day's mean temperature with all days in the same state and calendar month."""
    month_window = Window.partitionBy("state", "month").orderBy("temperature_avg_f")
    unbounded_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stats_df = _filter_days_with_temperature(daily_df).withColumns(
        {
            "comparison_days": F.count("*").over(unbounded_window),
            "total": F.sum("temperature_avg_f").over(unbounded_window),
            "colder_days": F.rank().over(month_window) - 1,
        }
    )
    return stats_df.withColumn(
        "normal_f", F.expr("cast(total / comparison_days AS decimal(10,2))")
    ).selectExpr(
        "state",
        "date",
        "temperature_avg_f",
        "comparison_days",
        "normal_f",
        "temperature_avg_f - normal_f AS anomaly_f",
        "colder_days / comparison_days AS colder_share",
    )


def find_extreme_spells(
    daily_df: DataFrame, heat_f: float = 90, cold_f: float = 20
) -> DataFrame:
    """Find runs of three or more consecutive days with a high >= ``heat_f``, or with a low <= ``cold_f``."""
    kind_sql = (
        f"explode(array(IF(temperature_max_f >= {float(heat_f)}, 'heat', NULL),"
        f" IF(temperature_min_f <= {float(cold_f)}, 'cold', NULL))) AS kind"
    )
    extreme_days_df = (
        daily_df.where("date IS NOT NULL")
        .selectExpr("*", kind_sql)
        .where("kind IS NOT NULL")
    )
    peak = F.expr(
        "IF(kind = 'heat', max(temperature_max_f), min(temperature_min_f)) AS peak_f"
    )
    return (
        merge_date_ranges(extreme_days_df, ["state", "kind"], "date", "date", peak)
        .where(F.col("days") >= MIN_SPELL_DAYS)
        .withColumnsRenamed({"first_day": "start_date", "last_day": "end_date"})
    )


def interpolate_gaps(daily_df: DataFrame, longest_gap: int = 14) -> DataFrame:
    """Return the observed daily means, filling gaps of up to ``longest_gap`` days by linear interpolation."""
    date_window = Window.partitionBy("state").orderBy("date")
    intervals_df = _filter_days_with_temperature(daily_df).select(
        "state",
        "date",
        F.col("temperature_avg_f").alias("start_f"),
        F.lead("temperature_avg_f").over(date_window).alias("end_f"),
        F.datediff(F.lead("date").over(date_window), "date").alias("steps"),
    )
    days_to_fill = f"IF(steps - 1 <= {int(longest_gap)}, steps - 1, 0)"
    exploded_df = intervals_df.withColumn(
        "step", F.expr(f"explode(sequence(0, {days_to_fill}))")
    )
    interpolation_sql = (
        "cast((start_f * (steps - step) + end_f * step) / steps AS decimal(10,2))"
    )
    return exploded_df.selectExpr(
        "state",
        "date_add(date, step) AS date",
        f"IF(step = 0, start_f, {interpolation_sql}) AS temperature_avg_f",
        "step > 0 AS interpolated",
    )


def compare_temperature_bands(panel_df: DataFrame) -> DataFrame:
    """Compute the mean and exact median residential price per ten-degree band of monthly temperature."""
    banded_df = materialize(
        panel_df.dropna(subset=["avg_temp_f", "price_residential"]).selectExpr(
            f"cast(floor(avg_temp_f / {BAND_WIDTH_F}) * {BAND_WIDTH_F} AS int) AS band_start_f",
            "state",
            "price_residential",
        )
    )
    means_df = banded_df.groupBy("band_start_f").agg(
        F.count("*").alias("months"),
        F.count_distinct("state").alias("num_states"),
        exact_mean("price_residential").alias("avg_price"),
    )
    medians_df = (
        compute_value_ranks(banded_df, ["band_start_f"], "price_residential")
        .groupBy("band_start_f")
        .agg(ranked_median("price_residential").alias("median_price"))
    )
    return means_df.join(medians_df, "band_start_f").withColumn(
        "imbalanced", is_imbalanced("num_states")
    )


def degree_days(
    spark: SparkSession, data_dir: str, base_f: float = BASE_TEMPERATURE_F
) -> DataFrame:
    """Return heating and cooling degree days per state and month, with residential price and gas generation."""
    panel_df = read_panel(
        spark, data_dir, "price_residential", "generation_natural_gas"
    )
    return compute_monthly_degree_days(
        read_daily_temperatures(spark, data_dir), base_f
    ).join(panel_df, list(MONTH_KEY), "left")


def gas_weather_sensitivity(
    spark: SparkSession,
    data_dir: str,
    base_f: float = BASE_TEMPERATURE_F,
    fewest_months: int = MIN_REGRESSION_MONTHS,
) -> DataFrame:
    """Estimate each state's additional gas generation per heating degree and per cooling degree.

    States with fewer than ``fewest_months`` months of both gas and temperature data are kept, with null coefficients.
    """
    return fit_degree_day_regression(
        degree_days(spark, data_dir, base_f), "generation_natural_gas", fewest_months
    )


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's deviation from its state's normal for that calendar month, and the share of colder days."""
    return compute_temperature_anomalies(read_daily_temperatures(spark, data_dir))


def extreme_temperature_spells(
    spark: SparkSession, data_dir: str, heat_f: float = 90, cold_f: float = 20
) -> DataFrame:
    """Return heat and cold spells, which strain the grid, with the residential price for the month each began."""
    spells_df = find_extreme_spells(
        read_daily_temperatures(spark, data_dir), heat_f, cold_f
    )
    return (
        with_year_and_month(spells_df, "start_date")
        .join(read_panel(spark, data_dir, "price_residential"), list(MONTH_KEY), "left")
        .select(*spells_df.columns, "price_residential")
    )


def fill_temperature_gaps(
    spark: SparkSession, data_dir: str, longest_gap: int = 14
) -> DataFrame:
    """Return daily mean temperatures with short gaps filled by linear interpolation."""
    return interpolate_gaps(read_daily_temperatures(spark, data_dir), longest_gap)


def price_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate residential prices by ten-degree temperature band, since both cold and heat can raise them."""
    return compare_temperature_bands(
        read_panel(spark, data_dir, "avg_temp_f", "price_residential")
    )

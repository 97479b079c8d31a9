"""Test models against reference implementations or by holdout error, and check for data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from gridpanel.analytics.temperature import degree_days, gas_weather_sensitivity
from gridpanel.models.forecast import forecast_prices
from gridpanel.models.fuel_mix import (
    cluster_mixes,
    fuel_mix_clusters,
    compute_fuel_mixes,
)
from gridpanel.models.linear import LinearModel, fit_least_squares
from gridpanel.models.price_levels import decompose_prices
from gridpanel.models.price_rise import predict_rises
from gridpanel.models.residential_price import (
    fit_and_score_prices,
    build_price_features,
    residential_price_model,
)
from gridpanel.models.wind_generation import (
    estimate_wind_generation,
    wind_generation_model,
)
from gridpanel.models.wind_speed import estimate_wind_speeds, impute_wind_speed
from gridpanel.plans.summary import read_panel
from gridpanel.plans.weather import aggregate_daily_weather, read_readings
from gridpanel.schemas import GENERATION_MEASURES, MONTH_KEY
from gridpanel.storage.workspace import materialize
from tests.comparison import assert_same_table, collect_sorted_rows
from tests.rows import generation, price, make_reading


@pytest.fixture(scope="module")
def panel(spark, samples):
    return materialize(read_panel(spark, str(samples / "sf0.1")))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return (
        df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
        .toArrow()
        .to_pandas()
    )


def compute_error_ratio(
    pdf: pd.DataFrame, actual: str, predicted: str, baseline: str, power: int = 1
) -> float:
    assert len(pdf) >= 1000 and np.isfinite(pdf[predicted]).all()
    errors = (
        pdf[[predicted, baseline]].sub(pdf[actual].astype(float), axis=0).abs() ** power
    )
    return errors[predicted].mean() / errors[baseline].mean()


def triple_measure(panel: DataFrame, measure: str, months: DataFrame) -> DataFrame:
    with_factor = panel.join(
        months.select(*MONTH_KEY, F.lit(3).alias("factor")), list(MONTH_KEY), "left"
    )
    scaled = F.expr(f"{measure} * coalesce(factor, 1)").cast(
        panel.schema[measure].dataType
    )
    return with_factor.withColumn(measure, scaled).drop("factor")


def test_forecast_beats_last_price_baseline_without_leakage(panel):
    forecasts = materialize(forecast_prices(panel))
    pdf = to_pandas(forecasts)
    backtest = forecasts.where("kind = 'backtest'")
    assert set(pdf.groupby(["state", "kind"]).size()) == {6}
    assert set(pdf.state) == {
        state
        for state, months in collect_sorted_rows(panel.groupBy("state").count())
        if months >= 18
    }
    assert (
        compute_error_ratio(
            pdf[pdf.kind == "backtest"], "price", "forecast_price", "baseline_price"
        )
        <= 0.9
    )
    rescored = forecast_prices(triple_measure(panel, "price", backtest)).where(
        "kind = 'backtest'"
    )
    assert_same_table(rescored.drop("price"), backtest.drop("price").toArrow())


def test_forecast_handles_gaps_and_non_positive_prices(spark, inputs):
    levels = {"A": -2, "B": 4}
    rows = [
        price(state, f"{year}-10", str(level))
        for state, level in levels.items()
        for year in range(2000, 2018)
    ]
    future = forecast_prices(read_panel(spark, inputs(raw_prices=rows), "price")).where(
        "kind = 'future'"
    )
    months = [(2017, 11), (2017, 12), (2018, 1), (2018, 2), (2018, 3), (2018, 4)]
    assert collect_sorted_rows(future, *MONTH_KEY, "price", "forecast_price") == [
        (state, *month, None, level)
        for state, level in levels.items()
        for month in months
    ]


def test_rise_probabilities_beat_base_rate_without_leakage(panel):
    scored = predict_rises(panel)[1]
    assert (
        compute_error_ratio(
            to_pandas(scored), "rose", "rise_probability", "base_rate", power=2
        )
        <= 0.95
    )
    latest = (
        scored.groupBy("state")
        .agg(F.max(F.struct("year", "month")).alias("last"))
        .select("state", "last.*")
    )
    rescored = predict_rises(
        triple_measure(triple_measure(panel, "price", latest), "avg_temp_f", latest)
    )[1]
    assert_same_table(rescored.drop("rose"), scored.drop("rose").toArrow())


def test_rise_probability_is_near_one_for_strictly_increasing_prices(spark, inputs):
    rows = [
        price("A", f"{2020 + step // 12}-{step % 12 + 1:02d}", str(step))
        for step in range(13)
    ]
    scored = predict_rises(read_panel(spark, inputs(raw_prices=rows)))[1]
    assert (
        collect_sorted_rows(scored, "rose", "base_rate", "rise_probability")
        == [(True, 1, pytest.approx(1, abs=0.01))] * 6
    )


def test_wind_generation_model_beats_state_mean_without_leakage(panel):
    scored = materialize(estimate_wind_generation(panel)[1])
    assert (
        compute_error_ratio(
            to_pandas(scored),
            "generation_wind",
            "predicted_generation",
            "baseline_generation",
        )
        <= 0.8
    )
    rescored = estimate_wind_generation(
        triple_measure(panel, "generation_wind", scored)
    )[1]
    assert_same_table(
        rescored.drop("generation_wind"), scored.drop("generation_wind").toArrow()
    )


def test_wind_speed_outlier_is_retained_without_affecting_predictions(spark, inputs):
    speeds = {"A": [10] * 8 + [999.9, 0], "B": [10] * 7}
    rows = [
        (state, f"2023-{month:02d}", speed)
        for state in speeds
        for month, speed in enumerate(speeds[state], 1)
    ]
    data_dir = inputs(
        raw_prices=[price(state, month, "9") for state, month, _ in rows],
        raw_generation=[
            generation(state, month, "50", "WND") for state, month, _ in rows
        ]
        * 2,
        raw_weather=[
            make_reading(state, f"{month}-01", "AWND", speed)
            for state, month, speed in rows
        ],
    )
    assert collect_sorted_rows(wind_generation_model(spark, data_dir)) == [
        ("A", 2023, month, "50.000", 50, 50) for month in (8, 9)
    ]


def test_wind_speed_model_beats_state_mean_without_leakage(spark, samples):
    daily = materialize(
        aggregate_daily_weather(
            read_readings(spark, str(samples / "sf0.01")), zero_filled=()
        )
    )
    scored = estimate_wind_speeds(daily)[1]
    holdout = to_pandas(scored.where("kind = 'held_out'"))
    assert (
        compute_error_ratio(holdout, "measured_mph", "estimated_mph", "baseline_mph")
        <= 0.95
    )
    perturbed = daily.withColumn(
        "wind_speed_avg_mph",
        F.expr("wind_speed_avg_mph + IF(day(date) % 5 = 0, 30, 0)"),
    )
    assert_same_table(
        estimate_wind_speeds(perturbed)[1].drop("measured_mph"),
        scored.drop("measured_mph").toArrow(),
    )


def test_wind_speed_partitions_scale_with_input_without_changing_estimates(
    spark, inputs, monkeypatch
):
    state_days = [(state, day) for state in range(200) for day in range(1, 11)]
    raw = [
        make_reading(f"S{state}", f"2023-01-{day:02d}", "AWND", state * day % 13)
        for state, day in state_days
    ]
    daily = aggregate_daily_weather(
        read_readings(spark, inputs(raw_weather=raw)), zero_filled=()
    )
    expected = estimate_wind_speeds(daily)[1].toArrow()
    monkeypatch.setattr("gridpanel.models.wind_speed.DAYS_PER_TASK", 100)
    scored = estimate_wind_speeds(daily)[1]
    assert scored.rdd.getNumPartitions() == len(raw) // 100
    assert_same_table(scored, expected)


def test_state_without_wind_readings_falls_back_to_global_mean(spark, inputs):
    readings = [
        make_reading("A", "2023-01-01", "TMAX", 50),
        make_reading("B", "2023-01-05", "AWND", 9),
    ]
    columns = ("state", "kind", "baseline_mph", "estimated_mph")
    no_fallback = impute_wind_speed(spark, inputs(raw_weather=readings))
    assert collect_sorted_rows(no_fallback, *columns) == [
        ("A", "missing", None, None),
        ("B", "held_out", None, None),
    ]
    with_fallback = impute_wind_speed(
        spark,
        inputs(raw_weather=[*readings, make_reading("C", "2023-01-01", "AWND", 4)]),
    )
    assert collect_sorted_rows(with_fallback, *columns) == [
        ("A", "missing", 4, 4),
        ("B", "held_out", 4, 4),
    ]


def test_residential_model_matches_numpy_least_squares(panel):
    pdf = (
        to_pandas(panel)
        .fillna(dict.fromkeys(GENERATION_MEASURES, 0))
        .sort_values(list(MONTH_KEY))
    )
    pdf = pdf[pdf.avg_temp_f.notna() & (pdf[list(GENERATION_MEASURES)].sum(axis=1) > 0)]
    amounts = pdf[list(GENERATION_MEASURES)].to_numpy()
    gas, coal, _, *renewables = (amounts / amounts.sum(axis=1, keepdims=True)).T
    temp_delta = pdf.avg_temp_f - 65
    month_index = pdf.year * 12 + pdf.month - 24_241
    degrees = [temp_delta.clip(0), (-temp_delta).clip(0)]
    features = np.column_stack(
        [np.ones(len(pdf)), *degrees, gas, coal, sum(renewables), month_index]
    )
    train_mask = pdf.price_residential.notna() & (pdf.year <= 2024)
    weights = np.linalg.lstsq(features[train_mask], pdf.price_residential[train_mask])[
        0
    ]

    scored = to_pandas(fit_and_score_prices(panel, 2024)[1]).sort_values(
        list(MONTH_KEY)
    )
    assert scored.training.to_list() == train_mask.to_list()
    np.testing.assert_allclose(scored.predicted_price, features @ weights, rtol=1e-9)
    assert to_pandas(fit_and_score_prices(panel, 1900)[1]).predicted_price.isna().all()


def test_residential_model_fits_noiseless_data_and_scores_unlabeled_months(
    spark, inputs
):
    months = [
        ("2024-01", 25, "14"),
        ("2024-02", 55, "11"),
        ("2024-03", 45, "12"),
        ("2024-04", 35, None),
    ]
    months += [("2025-01", 15, "999"), ("2025-02", None, "5")]
    data_dir = inputs(
        raw_prices=[price("A", month, "1") for month, *_ in months]
        + [price("A", month, value, "RES") for month, _, value in months],
        raw_generation=[generation("A", month, "7") for month, *_ in months],
        raw_weather=[
            make_reading("A", f"{month}-01", "TAVG", temp_f)
            for month, temp_f, _ in months
        ],
    )
    scored = residential_price_model(spark, data_dir).withColumn(
        "predicted", F.round("predicted_price", 6)
    )
    assert collect_sorted_rows(scored, "training", "predicted") == [
        (False, 13),
        (False, 15),
        (True, 11),
        (True, 12),
        (True, 14),
    ]


def test_saved_model_reproduces_predictions_and_reports_error_metrics(
    spark, samples, warehouse
):
    data_dir = str(samples / "sf0.01")
    scored = residential_price_model(spark, data_dir, warehouse.root)
    model = LinearModel.load(warehouse.table("residential_price_coefficients"))
    features = (
        read_panel(spark, data_dir)
        .join(scored, list(MONTH_KEY), "left_semi")
        .withColumns(build_price_features())
    )
    rescored = features.select(*MONTH_KEY, model.predict().alias("predicted_price"))
    assert_same_table(rescored, scored.select(rescored.columns).toArrow())

    mae = (
        to_pandas(scored)
        .eval("error = abs(predicted_price - price_residential)")
        .groupby("training")
        .error.mean()
    )
    reported = collect_sorted_rows(
        warehouse.read("residential_price_errors"), "subset", "mean_absolute_error"
    )
    assert dict(reported) == pytest.approx({"later": mae[False], "training": mae[True]})


def test_least_squares_handles_constant_and_collinear_features(spark):
    df = spark.range(9).selectExpr(
        "id / 7 AS a", "1 - id / 7 AS b", "0.1D AS c", "3 + 2 * id / 7 AS label"
    )
    model = fit_least_squares(df, ["a", "b", "c"], "label")
    assert df.select(F.max(F.abs(model.predict() - F.col("label")))).first()[0] < 1e-9


def test_price_levels_match_least_squares_per_connected_component(spark, inputs):
    months = {
        "A": (1, 2, 3),
        "B": (2, 3, 4),
        "C": (4, 5),
        "D": (3,),
        "X": (8, 9),
        "Y": (8, 9),
        "Z": (12,),
    }
    state_months = [(state, month) for state in months for month in months[state]]
    raw = [
        price(state, f"2023-{month:02d}", str(ord(state) * month % 11 - 2))
        for state, month in state_months
    ]
    pdf = to_pandas(
        decompose_prices(read_panel(spark, inputs(raw_prices=raw), "price"))
    )
    design = pd.get_dummies(pdf[["state", "month"]].astype(str)).to_numpy(float)
    np.testing.assert_allclose(
        pdf.fitted_price, design @ np.linalg.lstsq(design, pdf.price)[0], atol=1e-9
    )
    offsets = (pdf.fitted_price - pdf.month_level).groupby(pdf.state).mean()
    assert [
        offsets[list(states)].sum() for states in ("ABCD", "XY", "Z")
    ] == pytest.approx([0, 0, 0], abs=1e-9)


@pytest.mark.parametrize("clusters", [2, 6, 8])
def test_fuel_clusters_have_low_inertia_and_are_numbered_by_first_state(
    panel, clusters
):
    mixes = compute_fuel_mixes(panel)
    centroids, assignments = cluster_mixes(mixes, clusters)
    pdf = to_pandas(assignments.join(mixes.drop("leading_fuel"), "state")).sort_values(
        "state"
    )
    shares = pdf.filter(like="_share")

    def squared_distances(groups: pd.Series) -> pd.Series:
        return ((shares - shares.groupby(groups).transform("mean")) ** 2).sum(axis=1)

    assert list(pdf.cluster.unique()) == list(range(1, clusters + 1))
    assert (
        dict(collect_sorted_rows(centroids, "cluster", "cluster_size"))
        == pdf.cluster.value_counts().to_dict()
    )
    np.testing.assert_allclose(
        pdf.distance**2, squared_distances(pdf.cluster), atol=1e-9
    )
    assert (
        clusters < 6
        or squared_distances(pdf.cluster).sum()
        <= squared_distances(pdf.leading_fuel).sum()
    )


def test_equal_fuel_mixes_share_cluster_and_negative_totals_are_clipped_to_zero(
    spark, inputs, warehouse
):
    amounts = {
        "A": ("1", "3"),
        "B": ("100", "300"),
        "C": ("2", "-9"),
        "D": ("-1", "0"),
        "E": (None, "n/a"),
    }
    data_dir = inputs(
        raw_prices=[price(state, "2023-01", "9") for state in amounts],
        raw_generation=[
            generation(state, "2023-01", *pair)
            for state in amounts
            for pair in zip(amounts[state], ("NG", "COL"))
        ],
    )
    assert collect_sorted_rows(fuel_mix_clusters(spark, data_dir, warehouse.root)) == [
        ("A", "coal", 1, 2, 0),
        ("B", "coal", 1, 2, 0),
        ("C", "natural_gas", 2, 1, 0),
    ]
    assert collect_sorted_rows(
        warehouse.read("fuel_mix_centres"), "cluster", "centre_coal_share"
    ) == [(1, 0.75), (2, 0)]


def test_gas_sensitivity_recovers_coefficients_unless_data_is_insufficient(
    spark, inputs
):
    rows = [
        (state, month, base + 5 * month)
        for state, base in (("A", 30), ("B", 0))
        for month in range(1, 13)
    ]
    data_dir = inputs(
        raw_prices=[price(state, f"2023-{month:02d}", "9") for state, month, _ in rows],
        raw_generation=[
            generation(
                state,
                f"2023-{month:02d}",
                str(100 + max(2 * (65 - temp_f), 3 * (temp_f - 65))),
            )
            for state, month, temp_f in rows
        ],
        raw_weather=[
            make_reading(state, f"2023-{month:02d}-01", "TAVG", temp_f)
            for state, month, temp_f in rows
        ]
        * 2,
    )
    assert collect_sorted_rows(gas_weather_sensitivity(spark, data_dir)) == [
        pytest.approx(("A", 12, 2, 3, 100)),
        ("B", 12, None, None, None),
    ]
    below_min_months = collect_sorted_rows(
        gas_weather_sensitivity(spark, data_dir, fewest_months=13)
    )
    assert below_min_months == [(state, 12, None, None, None) for state in "AB"]


def test_gas_sensitivity_matches_least_squares_per_state(spark, samples):
    data_dir = str(samples / "sf0.01")
    by_state = to_pandas(
        degree_days(spark, data_dir).where("generation_natural_gas IS NOT NULL")
    ).groupby("state")
    fits = to_pandas(gas_weather_sensitivity(spark, data_dir)).set_index("state")
    assert fits.months.to_dict() == {state: len(group) for state, group in by_state}
    for state, fit in fits.drop(columns="months").iterrows():
        group = by_state.get_group(state)
        features = group[["heating_degree_days", "cooling_degree_days", "days"]].div(
            group.days, axis=0
        )
        weights, _, rank, _ = np.linalg.lstsq(features, group.generation_natural_gas)
        np.testing.assert_allclose(
            fit, weights if rank == 3 and len(group) >= 12 else np.nan, rtol=1e-7
        )

"""End-to-end tests from raw records to the summary, using a small dataset with hand-computed results."""

from datetime import datetime

import pytest

from gridpanel.analytics.prices import mean_price_by_state_year
from gridpanel.audits.summary import months_lost_by_summary
from gridpanel.plans.summary import read_panel, state_month_panel, state_month_summary
from gridpanel.plans.weather import weather_daily, weather_monthly
from gridpanel.schemas import MONTH_KEY, WEATHER_MEASURES
from tests.comparison import collect_sorted_rows
from tests.rows import days_after_load, generation, price, make_reading, write_inputs

PRICES = [
    price("TX", "2023-01", "10.005"),
    price("TX", "2023-01", "14.20", "RES"),
    price("TX", "2023-01", "9.10", "COM"),
    price("TX", "2023-01", "9.10", "COM"),
    price("TX", "2023-01", None, "OTH"),
    price("TX", "2023-01", "1.00", None),
    price("TX", "2023-02", "11.00"),
    price("TX", "2023-03", "n/a"),
    price("CA", "2023-01", None),
    price("CA", "2023-01", "26.45", "RES"),
    price("US", "2023-01", "12.78"),
    price("US", "2023-01", "12.50", ingested_at=days_after_load(1)),
]
GENERATION = [
    generation("TX", "2023-01", "20000.1235"),
    generation("TX", "2023-01", "-1.5", "HYC"),
    generation("TX", "2023-01", None, "SUN"),
    generation("TX", "2023-01", "5", sectorid="1"),
    generation("TX", "2023-01", "7", "PET"),
    generation("CA", "2023-01", "3000", "SUN"),
]
READINGS_BY_DAY = {
    1: [("TMAX", 60), ("TMAX", 62), ("TMIN", 41), ("PRCP", 0.25), ("AWND", 10)],
    2: [("TMAX", 50), ("TMIN", 30), ("TAVG", 42), ("PRCP", 0.004), ("SNOW", 1.5)],
    3: [("TMAX", 55)],
    4: [("SNWD", 2)],
}
SELECTED_COLUMNS = (
    *MONTH_KEY,
    "price",
    "price_commercial",
    "avg_temp_f",
    "generation_natural_gas",
    "generation_hydro",
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    readings = [
        make_reading("TX", f"2023-01-0{day}T00:00:00", *pair)
        for day, pairs in READINGS_BY_DAY.items()
        for pair in pairs
    ]
    input_dir = tmp_path_factory.mktemp("worked")
    return write_inputs(
        input_dir, raw_prices=PRICES, raw_generation=GENERATION, raw_weather=readings
    )


def test_daily_weather_uses_max_reading_and_fills_missing_measures(spark, data_dir):
    measures = (
        "temperature_max_f",
        "temperature_avg_f",
        "precipitation_inches",
        "wind_speed_avg_mph",
    )
    assert collect_sorted_rows(weather_daily(spark, data_dir), "date", *measures) == [
        ("2023-01-01", "62.00", "51.50", "0.25", "10.00"),
        ("2023-01-02", "50.00", "42.00", "0.00", "0.00"),
        ("2023-01-03", "55.00", None, "0.00", "0.00"),
        ("2023-01-04", None, None, "0.00", "0.00"),
    ]


def test_monthly_weather_aggregates_rounded_daily_values(spark, data_dir):
    assert collect_sorted_rows(weather_monthly(spark, data_dir), *WEATHER_MEASURES) == [
        ("55.67", "35.50", "46.75", "62.00", "30.00", "0.25", "1.50", "2.50", 1, 1)
    ]


def test_summary_keeps_duplicate_overall_prices_and_sums_sector_prices(spark, data_dir):
    assert collect_sorted_rows(
        state_month_summary(spark, data_dir), *SELECTED_COLUMNS
    ) == [
        ("TX", 2023, 1, "10.01", "18.20", "46.75", "20000.124", "-1.500"),
        ("TX", 2023, 2, "11.00", None, None, None, None),
        ("US", 2023, 1, "12.50", None, None, None, None),
        ("US", 2023, 1, "12.78", None, None, None, None),
    ]


def test_panel_uses_latest_record_per_key(spark, data_dir):
    assert collect_sorted_rows(
        state_month_panel(spark, data_dir), *SELECTED_COLUMNS
    ) == [
        ("TX", 2023, 1, "10.01", "9.10", "46.75", "20000.124", "-1.500"),
        ("TX", 2023, 2, "11.00", None, None, None, None),
        ("US", 2023, 1, "12.50", None, None, None, None),
    ]


def test_stored_summary_has_run_timestamp_and_column_comments(
    spark, data_dir, warehouse
):
    state_month_summary(
        spark, data_dir, warehouse.root, run_time=datetime(2026, 3, 8, 2, 30)
    )
    summary_df = warehouse.read("state_month_summary")
    assert len(summary_df.columns) == 28
    assert all(field.metadata["comment"] for field in summary_df.schema)
    assert "cents per kWh" in summary_df.schema["price_residential"].metadata["comment"]
    assert set(collect_sorted_rows(summary_df, "transformed_at")) == {
        ("2026-03-08 02:30:00",)
    }


def test_month_without_overall_price_is_reported_as_dropped(spark, data_dir):
    assert collect_sorted_rows(months_lost_by_summary(spark, data_dir)) == [
        ("CA", 2023, 1, True, False, True)
    ]


def test_mean_price_filters_by_state_and_year(spark, data_dir):
    assert collect_sorted_rows(
        mean_price_by_state_year(spark, data_dir, ["TX"], [2023])
    ) == [("TX", 2023, 10.505, 2)]
    assert (
        collect_sorted_rows(mean_price_by_state_year(spark, data_dir, years=[2022]))
        == []
    )


def test_read_panel_rejects_unknown_measure(spark, data_dir):
    with pytest.raises(ValueError, match="Unknown measures"):
        read_panel(spark, data_dir, "price_of_tea")

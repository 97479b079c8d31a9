"""Test analytics and audit jobs against hand-computed results, covering gaps, ties, boundary values and null keys."""

import pytest

from gridpanel.analytics.price_series import compute_annual_price_slopes
from gridpanel.jobs import BATCH_JOBS
from tests.comparison import collect_sorted_rows
from tests.rows import generation, make_monthly_body, page, price, make_reading, update


@pytest.fixture
def run(spark, inputs):
    """Return a function that runs a batch job on the given input rows and collects its sorted output."""
    return lambda job_name, **tables: collect_sorted_rows(
        BATCH_JOBS[job_name](spark, inputs(**tables))
    )


def make_residential_prices(
    state: str | None, period: str | None, value: float
) -> list[dict]:
    return [price(state, period, "1"), price(state, period, str(value), "RES")]


def pairs(*points: tuple[str, str, float, float]) -> dict[str, list[dict]]:
    """Build raw price and weather rows from (state, month, temperature, residential price) tuples."""
    return {
        "raw_prices": [
            row
            for state, month, _, value in points
            for row in make_residential_prices(state, month, value)
        ],
        "raw_weather": [
            make_reading(state, f"{month}-01", "TAVG", temp_f)
            for state, month, temp_f, _ in points
        ],
    }


def test_correlation_points_include_both_coefficients_and_keep_rows_with_null_coefficient(
    run,
):
    tables = pairs(
        ("A", "2023-01", 1, 1),
        ("A", "2023-02", 2, 3),
        ("B", "2023-01", 3, 2),
        ("B", "2023-02", None, 9),
    )
    assert run("correlation_points", **tables) == [
        ("A", 2023, 1, "1.00", "1.00", 0.5, 1.0),
        ("A", 2023, 2, "2.00", "3.00", 0.5, 1.0),
        ("B", 2023, 1, "3.00", "2.00", 0.5, None),
    ]


def test_rank_correlation_uses_average_rank_for_ties(run):
    tables = pairs(
        ("A", "2022-12", 1, 5),
        ("A", "2023-01", 2, 5),
        ("A", "2023-02", 2, 90),
        ("A", "2023-03", 70, 90),
    )
    assert run("rank_correlation", **tables) == [
        (None, 4, pytest.approx(0.5**0.5)),
        (2022, 1, None),
        (2023, 3, 0.5),
    ]


def test_price_trend_includes_duplicates_and_null_states_without_filling_gaps(run):
    prices = [price("A", "2022-12", "1")] * 2 + [
        price(None, "2022-12", "7"),
        price("A", None, "99"),
    ]
    assert run(
        "monthly_price_trend",
        raw_prices=prices + make_residential_prices("B", "2023-03", 8),
    ) == [
        (2022, 12, 1, 3.0, None, None, None, 1),
        (2023, 3, 2, 1.0, 8.0, None, None, 1),
    ]


def test_sectors_without_prices_are_listed_but_excluded_from_imbalance_check(run):
    price_by_state = {"A": 0, "B": 2, "C": 4, None: 6}
    prices = [
        row
        for state, value in price_by_state.items()
        for row in make_residential_prices(state, "2023-01", value)
    ]
    assert run(
        "sector_price_comparison",
        raw_prices=[*prices, price("A", "2023-01", "5", "COM")],
    ) == [
        ("commercial", 5.0, 1, 1, True),
        ("industrial", None, 0, 0, True),
        ("other", None, 0, 0, True),
        ("residential", 2.0, 3, 3, True),
        ("transportation", None, 0, 0, True),
    ]


def test_generation_profile_applies_to_all_years_and_three_to_one_ratio_is_imbalanced(
    run,
):
    prices = [
        price(state, "2022-01", str(value)) for value, state in enumerate("ABCD", 1)
    ]
    prices += [price(state, "2023-01", "9") for state in "ABE"]
    generation_rows = [generation(state, "2022-01", "5") for state in "ABC"]
    generation_rows += [generation(state, "2022-01", "5", "COL") for state in "AD"]
    assert run(
        "price_by_generation_profile", raw_prices=prices, raw_generation=generation_rows
    ) == [
        (2022, "coal", 4.0, 1, True),
        (2022, "natural_gas", 2.0, 3, True),
        (2023, "natural_gas", 9.0, 2, False),
        (2023, "unknown", 9.0, 1, False),
    ]


def test_price_changes_do_not_span_gaps_and_pct_change_requires_positive_baseline(run):
    price_by_month = {"2022-01": "0", "2022-02": "8", "2023-01": "4", "2023-02": "10"}
    assert run(
        "price_changes",
        raw_prices=[price("A", *entry) for entry in price_by_month.items()],
    ) == [
        ("A", 2022, 1, "0.00", None, None, None, 1, 0.0),
        ("A", 2022, 2, "8.00", "8.00", None, None, 2, 4.0),
        ("A", 2023, 1, "4.00", None, "4.00", None, 2, 6.0),
        ("A", 2023, 2, "10.00", "6.00", "2.00", 25.0, 2, 7.0),
    ]


def test_spike_requires_six_neighbours_and_price_25_percent_above_their_median(run):
    neighbour_prices = {
        "2023-01": "7",
        "2023-02": "7",
        "2023-03": "7",
        "2023-08": "9",
        "2023-09": "9",
    }
    prices = [
        price(state, *entry) for state in "ABC" for entry in neighbour_prices.items()
    ]
    prices += [
        price("A", "2024-01", "9"),
        price("B", "2024-01", "9"),
        price("C", "2024-02", "9"),
    ]
    prices += [
        price("A", "2023-07", "10"),
        price("B", "2023-07", "9.99"),
        price("C", "2023-07", "50"),
    ]
    assert run("price_spikes", raw_prices=prices) == [
        ("A", 2023, 7, "10.00", "8.000", 6, None, None)
    ]


def test_seasonality_uses_only_complete_years_with_positive_prices(run):
    prices_by_year = {
        2021: [13] + [1] * 11,
        2022: [5] * 12,
        2023: [0] + [9] * 11,
        2024: [9] * 11,
    }
    monthly_prices = [
        (f"{year}-{month:02d}", value)
        for year in prices_by_year
        for month, value in enumerate(prices_by_year[year], 1)
    ]
    result = run(
        "price_seasonality",
        raw_prices=[
            row
            for entry in monthly_prices
            for row in make_residential_prices("A", *entry)
        ],
    )
    assert result == [
        ("A", 1, 2, 3.75, 1.0, 6.5),
        *(("A", month, 2, 0.75, 0.5, 1.0) for month in range(2, 13)),
    ]


def test_constant_price_has_exactly_zero_slope_regardless_of_partitioning(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    panel_df = spark.range(300 * 78).selectExpr(
        "string(id % 300) AS state",
        "int(2020 + id DIV 3600) AS year",
        "int(id DIV 300 % 12 + 1) AS month",
        "cast(7.01 + id % 300 * 0.13 AS decimal(10,2)) AS price",
    )
    assert set(
        collect_sorted_rows(
            compute_annual_price_slopes(panel_df.repartition(7)),
            "slope",
            "median_slope",
        )
    ) == {(0, 0)}


def test_ranking_ties_on_rounded_means_and_rank_change_is_null_after_missing_year(run):
    monthly_prices = [
        ("A", "2022-01", 5),
        ("A", "2022-02", 5.01),
        ("B", "2022-01", 5.01),
        ("C", "2022-01", 1),
    ]
    monthly_prices += [("C", "2023-01", 2), ("A", "2024-01", 3)]
    assert run(
        "state_price_ranking",
        raw_prices=[
            row for entry in monthly_prices for row in make_residential_prices(*entry)
        ],
    ) == [
        ("A", 2022, 2, "5.01", 1, 3, None),
        ("A", 2024, 1, "3.00", 1, 1, None),
        ("B", 2022, 1, "5.01", 1, 3, None),
        ("C", 2022, 1, "1.00", 3, 3, None),
        ("C", 2023, 1, "2.00", 1, 1, 2),
    ]


def test_leading_fuel_breaks_ties_by_fuel_order_and_resets_streak_after_missing_year(
    run,
):
    annual_generation = [
        (2020, "5", "COL"),
        (2021, "-1", "COL"),
        (2022, "4", "COL"),
        (2022, "4", "NG"),
        (2024, "1", "NG"),
    ]
    generation_rows = [
        generation("A", f"{year}-01", amount, fuel)
        for year, amount, fuel in annual_generation
    ]
    prices = [price("A", f"{year}-01", "1") for year in range(2020, 2025)]
    assert run(
        "leading_fuel_switches", raw_prices=prices, raw_generation=generation_rows
    ) == [
        ("A", 2020, "coal", None, False, 2020),
        ("A", 2021, "coal", "coal", False, 2020),
        ("A", 2022, "natural_gas", "coal", True, 2022),
        ("A", 2024, "natural_gas", None, False, 2024),
    ]


def test_gaps_of_up_to_fourteen_days_are_linearly_interpolated(run):
    observations = [
        ("A", 1, -0.01),
        ("A", 2, None),
        ("A", 3, 0),
        ("A", 19, 50),
        ("B", 1, 1),
        ("B", 16, 16),
    ]
    readings = [
        make_reading(state, f"2023-01-{day:02d}", "TAVG", temp_f)
        for state, day, temp_f in observations
    ]
    assert run("fill_temperature_gaps", raw_weather=readings) == [
        ("A", "2023-01-01", "-0.01", False),
        ("A", "2023-01-02", "-0.01", True),
        ("A", "2023-01-03", "0.00", False),
        ("A", "2023-01-19", "50.00", False),
        *(
            ("B", f"2023-01-{day:02d}", f"{day}.00", 1 < day < 16)
            for day in range(1, 17)
        ),
    ]


def test_any_row_with_station_and_valid_date_ends_weather_gap(run):
    readings = [
        make_reading("A", f"2024-{day}", None, None)
        for day in ("02-27", "02-27", "02-30", "03-02", "03-03")
    ]
    readings.append(make_reading("A", "2024-02-29", "TMAX", 1, station=None))
    assert run("weather_gaps", raw_weather=readings) == [
        ("A-1", "2024-02-28", "2024-03-01", 3)
    ]


def test_station_bias_attributes_daily_max_to_station_only_without_ties(run):
    tmax_by_day = {
        1: {"x": 10, "y": 10, "z": 4},
        2: {"x": 1, "y": 2.004},
        3: {"x": 7, "y": None, None: 9},
    }
    readings = [
        make_reading(
            "A", f"2023-01-0{day}", "TMAX", tmax_by_day[day][station], station=station
        )
        for day in tmax_by_day
        for station in tmax_by_day[day]
    ]
    readings += [
        make_reading("A", "2023-01-01", "TMAX", 3, station="z"),
        make_reading("B", "2023-01-01", "TMAX", 3),
    ]
    assert run("station_bias", raw_weather=readings) == [
        ("A", "x", "TMAX", 3, 2, 0, 1.0, 2.0),
        ("A", "y", "TMAX", 2, 2, 1, 2.0, 2.0),
        ("A", "z", "TMAX", 1, 1, 0, -6.0, 6.0),
        ("B", "B-1", "TMAX", 1, 0, 0, None, None),
    ]


def test_summary_changes_exclude_unchanged_values(run):
    new_prices = {"A": "5.00", "B": None, "D": "0"}
    assert run(
        "summary_changes",
        raw_prices=[price(state, "2023-01", "5") for state in "ABC"],
        price_updates=[
            update(update_id, 1, price(state, "2023-01", new_prices[state]))
            for update_id, state in enumerate(new_prices)
        ],
        generation_updates=[update(1, 1, generation("C", "2023-01", "0"))],
    ) == [
        ("B", 2023, 1, "price", "deleted", "5.000", None),
        ("C", 2023, 1, "generation_natural_gas", "updated", None, "0.000"),
        ("D", 2023, 1, "price", "inserted", None, "0.000"),
    ]


def test_update_is_late_only_when_delay_exceeds_one_day(run):
    updates = [
        update(*arrival, price(None, None, None))
        for arrival in [(3, 0.5), (1, 2), (2, 1), (3, 0.5)]
    ]
    assert run("update_lateness", price_updates=updates) == [
        ("prices", "2026-07-01", 2, 1, 1, 129_600),
        ("prices", "2026-07-02", 1, 1, 0, 86_400),
        ("prices", "2026-07-03", 1, 1, 0, 0),
    ]


def test_weighted_price_includes_only_states_with_positive_generation(run):
    prices = [
        price(state, "2023-01", value)
        for state, value in zip("ABCD", ("10", "20", "99", "99"))
    ]
    generation_rows = [
        generation(state, "2023-01", amount)
        for state, amount in zip("ABC", ("2", "1", "-1"))
    ]
    generation_rows.append(generation("A", "2023-01", "1", "SUN"))
    assert run(
        "generation_weighted_price", raw_prices=prices, raw_generation=generation_rows
    ) == [(2023, 1, 2, 15.0, 12.5)]


def test_freshness_lag_is_relative_to_latest_month_per_feed(run):
    prices = [
        price("A", "2023-02", "1"),
        price("B", "2022-11", "1"),
        price("B", "2023-09", "1", "RES"),
    ]
    readings = [
        make_reading("B", "2021-05-31", "TMAX", 1),
        make_reading("B", "2023-01-01", "TMAX", None),
    ]
    assert run(
        "feed_freshness",
        raw_prices=[*prices, price(None, "2024-01", "1")],
        raw_weather=readings,
    ) == [
        ("prices", "A", "2023-02-01", 0),
        ("prices", "B", "2022-11-01", 3),
        ("weather", "B", "2021-05-01", 0),
    ]


def test_overall_price_is_flagged_only_outside_inclusive_sector_price_range(run):
    prices = [
        price(state, "2023-01", value)
        for state, value in zip("ABC", ("9", "9.01", "50"))
    ]
    prices += [
        price(state, "2023-01", *sector_price)
        for state in "AB"
        for sector_price in zip("975", ("RES", "COM", "IND"))
    ]
    result = run(
        "inconsistent_overall_prices",
        raw_prices=[*prices, price("C", "2023-01", "9", "RES")],
    )
    assert result == [("B", 2023, 1, "9.01", "5.00", "9.00")]


def test_reverted_price_change_is_not_counted_as_revision(run):
    revisions = [
        ("A", 1, "6"),
        ("B", 1, "2"),
        ("C", 1, None),
        ("D", 1, "9"),
        ("D", 2, "5"),
    ]
    updates = [
        update(update_id, day, price(state, "2023-01", value))
        for update_id, (state, day, value) in enumerate(revisions)
    ]
    prices = [price(state, "2023-01", "5") for state in "ABCD"]
    assert run("price_revision_sizes", raw_prices=prices, price_updates=updates) == [
        ("2023-01", 4, 2, 1, -1.0, "3.00")
    ]


def test_generation_load_audit_reports_missing_records_when_page_is_duplicated(run):
    body = make_monthly_body([{"period": "2023-01"}, {"period": "2023-02"}], total=5)
    result = run(
        "generation_load_audit", generation_pages=[page(1, 0, body), page(2, 2, body)]
    )
    assert result == [("load", 2, False, 2, "2023-01", "2023-02", 5, 3)]

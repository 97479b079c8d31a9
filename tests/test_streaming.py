"""Test each streaming job across two input batches, with a restart in between and a replayed micro-batch."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridpanel.schemas import INPUT_SCHEMAS
from gridpanel.storage.keyed import MAX_LOG_PARTS
from gridpanel.streaming import jobs
from tests.comparison import collect_sorted_rows
from tests.rows import (
    to_arrow_table,
    generation,
    make_monthly_body,
    page,
    price,
    make_reading,
    update,
    make_weather_page,
)


@pytest.fixture
def deliver(warehouse, inputs, tmp_path):
    """Return a function that writes rows to the landing directory, restarts a job and processes all available input."""
    data_dir = inputs(
        stations=[{"station_id": "TX-1", "state": "TX"}],
        raw_prices=[price("TX", "2023-01", "10"), price("TX", "2023-03", "20")],
        raw_generation=[generation("TX", "2023-01", "5")],
    )
    landing_dir = tmp_path / "landing"
    for table in INPUT_SCHEMAS:
        (landing_dir / table).mkdir(parents=True)

    def write_and_run(job, **tables):
        for table, rows in tables.items():
            pq.write_table(
                to_arrow_table(table, rows),
                landing_dir / table / f"{uuid.uuid4().hex}.parquet",
            )
        # Simulate a crash after the first batch is written but before its checkpoint commit.
        for commit_file in Path(warehouse.root).glob("stream_progress/*/commits/*0*"):
            commit_file.unlink()
        return job(jobs.StreamConfig(warehouse, str(landing_dir), data_dir)).drain()

    return write_and_run


def test_weather_pages_are_appended_exactly_once(spark, warehouse, deliver):
    deliver(
        jobs.stream_ingest_weather,
        weather_pages=[
            make_weather_page(1, [{"value": 1}]),
            make_weather_page(2, "<html>"),
        ],
    )
    result_df = deliver(
        jobs.stream_ingest_weather, weather_pages=[make_weather_page(3, [{"value": 1}])]
    )
    assert collect_sorted_rows(result_df, "page_id", "state", "value") == [
        (1, "TX", 1.0),
        (3, "TX", 1.0),
    ]
    skipped_df = spark.read.parquet(
        f"{warehouse.root}/streamed_skipped_weather_requests"
    )
    assert collect_sorted_rows(skipped_df, "page_id", "reason") == [(2, "bad_body")]


def test_successful_retry_recovers_failed_load(deliver):
    first_batch = [
        page(1, 2, make_monthly_body([{"period": "c"}])),
        page(2, 0, None, status=None),
    ]
    first_batch.append(page(3, 0, make_monthly_body([{}, {}]), load_id="other"))
    assert collect_sorted_rows(
        deliver(jobs.stream_generation_loads, generation_pages=first_batch)
    )[0] == ("load", "failed", 2, 0, 0)
    retry_batch = [page(4, 0, make_monthly_body([{"period": "a"}, {"period": "b"}]))]
    assert collect_sorted_rows(
        deliver(jobs.stream_generation_loads, generation_pages=retry_batch)
    ) == [
        ("load", "short_page", 3, 2, 3),
        ("other", "open", 1, 1, 2),
    ]


def test_redelivered_price_is_deduplicated(spark, warehouse, deliver):
    first_batch = [
        update(1, 0, price("TX", "2023-01", "9.105")),
        update(2, 90, price("TX", "2023-01", "n/a")),
    ]
    deliver(jobs.stream_clean_prices, price_updates=first_batch)
    result_df = deliver(
        jobs.stream_clean_prices,
        price_updates=[first_batch[0], {**first_batch[0], "update_id": 3}],
    )
    assert collect_sorted_rows(result_df, "update_id", "price") == [
        (1, "9.11"),
        (3, "9.11"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{warehouse.root}/streamed_unreadable_prices"), "update_id"
    ) == [(2,)]


def test_late_record_does_not_restore_deleted_generation(deliver):
    deliver(
        jobs.stream_generation_upserts,
        generation_updates=[update(1, 9, generation("TX", "2023-01", None))],
    )
    late_updates = [
        update(2, 1, generation("TX", "2023-01", "7")),
        update(3, 1, generation("TX", "2023-02", "8")),
    ]
    result_df = deliver(jobs.stream_generation_upserts, generation_updates=late_updates)
    assert collect_sorted_rows(result_df, "period", "generation") == [
        ("2023-02", "8.000")
    ]


def test_weather_correction_preserves_other_readings_for_same_day(deliver):
    tmax_reading = make_reading("TX", "2020-01-01", "TMAX", 90)
    tmin_reading = make_reading("TX", "2020-01-01", "TMIN", 30)
    deliver(
        jobs.stream_weather_daily,
        weather_updates=[update(1, 1, tmax_reading), update(2, 1, tmin_reading)],
    )
    result_df = deliver(
        jobs.stream_weather_daily,
        weather_updates=[update(3, 2, {**tmax_reading, "value": 50})],
    )
    assert collect_sorted_rows(result_df, "temperature_max_f", "temperature_avg_f") == [
        ("50.00", "40.00")
    ]


def test_new_panel_row_includes_earlier_generation_and_weather_updates(deliver):
    initial_df = deliver(
        jobs.stream_summary_refresh,
        generation_updates=[update(1, 1, generation("CA", "2023-01", "3"))],
        weather_updates=[update(1, 1, make_reading("CA", "2023-01-01", "TAVG", 50))],
    )
    assert initial_df.where("state = 'CA'").isEmpty()
    result_df = deliver(
        jobs.stream_summary_refresh,
        price_updates=[update(1, 2, price("CA", "2023-01", "25"))],
    )
    assert collect_sorted_rows(
        result_df, "state", "price", "avg_temp_f", "generation_natural_gas"
    ) == [
        ("CA", "25.00", "50.00", "3.000"),
        ("TX", "10.00", None, "5.000"),
        ("TX", "20.00", None, None),
    ]


def test_price_alerts_once_using_latest_baseline_at_or_before_its_month(deliver):
    first_batch = [
        update(1, 1, price("TX", "2023-01", "11")),
        update(2, 1, price("TX", "2023-01", "10.99")),
    ]
    deliver(jobs.stream_price_alerts, price_updates=first_batch * 2)
    second_batch = [
        first_batch[0],
        update(3, 2, price("TX", "2023-02", "8")),
        update(4, 2, price("TX", "2022-12", "1")),
    ]
    alerts_df = deliver(jobs.stream_price_alerts, price_updates=second_batch)
    assert collect_sorted_rows(
        alerts_df, "update_id", "baseline_period", "kind", "change_pct"
    ) == [
        (1, "2023-01", "revision", 10.0),
        (3, "2023-01", "new_month", -20.0),
    ]


def test_late_record_is_counted_in_its_event_time_hour(deliver):
    deliver(
        jobs.stream_load_counts,
        price_updates=[
            update(day, day, price("TX", "2023-05", "n/a")) for day in (0, 60)
        ],
    )
    counts_df = deliver(
        jobs.stream_load_counts,
        price_updates=[update(99, 0.04, price("TX", "2021-01", None))],
    )
    assert collect_sorted_rows(counts_df) == [
        ("prices", "2026-07-01 00:00:00", 2, 1, "2021-01", "2023-05"),
        ("prices", "2026-08-30 00:00:00", 1, 0, "2023-05", "2023-05"),
    ]


def test_late_reading_merges_adjacent_station_spells(deliver):
    def make_daily_updates(*days: int) -> list[dict]:
        return [
            update(day, 1, make_reading("TX", f"2023-01-0{day}", "TMAX", 1))
            for day in days
        ]

    assert (
        deliver(
            jobs.stream_station_spells, weather_updates=make_daily_updates(1, 3, 7)
        ).count()
        == 3
    )
    assert collect_sorted_rows(
        deliver(jobs.stream_station_spells, weather_updates=make_daily_updates(2, 3))
    ) == [
        ("TX-1", "2023-01-01", "2023-01-03", 3, 3, False),
        ("TX-1", "2023-01-07", "2023-01-07", 1, 1, True),
    ]


def test_alert_directory_count_stays_bounded_across_many_batches(
    warehouse, inputs, tmp_path
):
    (tmp_path / "price_updates").mkdir()
    for batch_id in range(50):
        batch_table = to_arrow_table(
            "price_updates", [update(batch_id % 40, 1, price("TX", "2023-01", "20"))]
        )
        pq.write_table(batch_table, tmp_path / "price_updates" / f"{batch_id}.parquet")
    data_dir = inputs(raw_prices=[price("TX", "2023-01", "10")])
    config = jobs.StreamConfig(warehouse, str(tmp_path), data_dir, {"price_updates": 1})
    alerts_df = jobs.stream_price_alerts(config).drain()
    assert collect_sorted_rows(alerts_df, "update_id") == [
        (update_id,) for update_id in range(40)
    ]
    assert (
        len({Path(file).parent for file in alerts_df.inputFiles()}) <= MAX_LOG_PARTS + 1
    )

"""Tests that incremental updates are idempotent, independent of order and batching, and recover from failures."""

from pathlib import Path

import pytest

from gridpanel.definitions import get_definition_sql
from gridpanel.incremental.history import price_revision_history
from gridpanel.incremental.panel import CurrentPanel, Delivery
from gridpanel.incremental.quarantine import get_quarantine_table
from gridpanel.incremental.records import CurrentRecords, upsert_prices
from gridpanel.incremental.weather import CurrentWeather
from gridpanel.schemas import PRICES
from gridpanel.storage.keyed import KeyedTable, MergeReport
from gridpanel.storage.tables import Table
from tests.comparison import assert_same_table, collect_sorted_rows, run_sql
from tests.odd_rows import EDGE_CASE_ROWS
from tests.rows import (
    to_dataframe,
    generation,
    price,
    make_reading,
    update,
    write_inputs,
)


def test_merge_inserts_updates_deletes_and_quarantines(spark, warehouse):
    def apply_updates(*updates: dict) -> MergeReport:
        return prices.apply(to_dataframe(spark, "price_updates", updates))

    prices = CurrentRecords(warehouse, PRICES)
    prices.start(
        to_dataframe(
            spark, "raw_prices", [price(state, "2023-01", "5") for state in "ABC"]
        )
    )
    batch = [
        update(1, 0, price("A", "2023-01", "4")),
        update(2, 9, price("B", "2023-01", None)),
        update(3, 9, price("C", "2023-01", "5.001")),
        update(4, 9, price("D", "2023-01", "7")),
        update(5, 9, price("A", "2023-01", "n/a")),
        update(6, 9, price("A", "2023-1", "1")),
        update(7, 9, price(None, "2023-01", "1")),
    ]
    assert apply_updates(*batch) == MergeReport(inserted=1, changed=1, deleted=1)
    assert apply_updates(*batch) == MergeReport()
    update_predating_delete = update(8, 3, price("B", "2023-01", "6"))
    assert apply_updates(update_predating_delete) == MergeReport()

    current_rows = collect_sorted_rows(prices.read(), "state", "price", "update_id")
    assert current_rows == [("A", "4.00", 1), ("C", "5.00", 3), ("D", "7.00", 4)]
    assert collect_sorted_rows(
        get_quarantine_table(warehouse, "price_updates").read(), "update_id", "cause"
    ) == [
        (5, "unreadable_number"),
        (6, "invalid_period"),
        (7, "missing_key"),
    ]
    assert len(warehouse.table("current_prices/base").history()) == 1


def test_correction_lowers_maximum_and_rewrites_only_affected_day_and_month(
    spark, warehouse
):
    readings = [
        make_reading("TX", "2023-01-01", "TMAX", 99),
        make_reading("TX", "2023-01-01", "TMAX", 60, station="TX-2"),
    ]
    readings += [
        make_reading("TX", "2023-01-02", "TMAX", 50),
        make_reading("TX", "2023-02-01", "TMAX", 70),
    ]
    weather = CurrentWeather(warehouse, to_dataframe(spark, "raw_weather", readings))
    weather.start()
    weather.apply(
        to_dataframe(
            spark,
            "weather_updates",
            [update(1, -5, make_reading("TX", "2023-01-01", "TMAX", 40))],
        )
    )
    assert collect_sorted_rows(weather.monthly.read(), "month", "highest_temp_f") == [
        (1, "60.00"),
        (2, "70.00"),
    ]
    for table in (weather.daily, weather.monthly):
        assert warehouse.read(f"{table.name}/changes").count() == 1


def test_quarantine_keeps_rows_from_batches_sharing_a_directory(
    spark, warehouse, tmp_path
):
    for update_id in (1, 2):
        invalid_update = update(update_id, 1, price("A", "2023-01", "n/a"))
        upsert_prices(
            spark,
            write_inputs(tmp_path, price_updates=[invalid_update, invalid_update]),
            warehouse.root,
        )
    assert collect_sorted_rows(
        get_quarantine_table(warehouse, "price_updates").read(), "update_id"
    ) == [(1,), (2,)]


def test_merge_reads_only_affected_month_partitions(spark, inputs, warehouse):
    months = ("2020-02", "2020-03", "2023-05", "2026-06", "2026-07")
    data_dir = inputs(
        raw_prices=[price("A", month, "5") for month in months],
        raw_generation=[generation("A", month, "3") for month in months],
        raw_weather=[
            make_reading("A", f"{month}-0{day}", "TMAX", 50)
            for month in months
            for day in (1, 2)
        ],
        price_updates=[update(1, 1, price("A", "2026-07", "6"))],
        weather_updates=[update(1, 1, make_reading("A", "2020-03-01", "TMAX", 70))],
    )
    panel = CurrentPanel.started_from(warehouse, data_dir)
    partition_files = Path(warehouse.root).rglob("part=*/*.parquet")
    unaffected_files = [
        path
        for path in partition_files
        if path.parent.name not in ("part=202003", "part=202607")
    ]
    original_contents = {
        path: path.read_bytes()
        for path in (*unaffected_files, *Path(data_dir).glob("raw_*"))
    }
    # Temporarily corrupt these files so the merge fails if it reads any of them.
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    assert (
        panel.apply(Delivery.read(spark, data_dir)) == MergeReport(changed=2)
        and len(unaffected_files) == 6 * 3
    )
    for path, content in original_contents.items():
        path.write_bytes(content)
    changed_df = panel.table.read().where("price > 5 OR avg_temp_max_f > 50")
    assert collect_sorted_rows(changed_df, "year", "price", "avg_temp_max_f") == [
        (2020, "5.00", "60.00"),
        (2026, "6.00", "50.00"),
    ]


def test_panel_row_is_inserted_and_deleted_with_all_sector_price(
    spark, inputs, warehouse
):
    data_dir = inputs(
        raw_prices=[
            price("A", "2023-01", "5"),
            price("B", "2023-01", "5"),
            price("C", "2023-01", "8", "RES"),
        ],
        raw_generation=[generation(state, "2023-01", "3") for state in "BC"],
        price_updates=[
            update(1, 1, price("A", "2023-01", None)),
            update(2, 1, price("C", "2023-01", "6")),
        ],
        generation_updates=[update(1, 1, generation("B", "2023-01", None))],
    )
    panel = CurrentPanel.started_from(warehouse, data_dir)
    assert panel.apply(Delivery.read(spark, data_dir)) == MergeReport(
        inserted=1, changed=1, deleted=1
    )
    assert collect_sorted_rows(
        panel.table.read(),
        "state",
        "price",
        "price_residential",
        "generation_natural_gas",
    ) == [
        ("B", "5.00", None, None),
        ("C", "6.00", "8.00", "3.000"),
    ]


def test_merge_scans_base_tables_once_and_writes_only_newer_records(
    spark, inputs, warehouse, monkeypatch
):
    revision = update(1, 1, price("A", "2023-01", "6"))
    stale_update = update(2, -1, price("A", "2023-01", "1", "RES"))
    null_key_update = update(3, 1, price(None, "2023-01", "2"))
    data_dir = inputs(
        raw_prices=[
            price("A", "2023-01", "5"),
            price("A", "2023-01", "8", "RES"),
            price("B", "2023-01", "7"),
        ],
        raw_generation=[generation(state, "2023-01", "3") for state in "AB"],
        price_updates=[revision, revision, stale_update, null_key_update],
        generation_updates=[update(1, 1, generation("B", "2023-01", None))],
    )
    panel = CurrentPanel.started_from(warehouse, data_dir)
    scanned_tables = []
    read_months = Table.read_months

    def spy_read_months(table, months):
        scanned_tables.append(table.name)
        return read_months(table, months)

    monkeypatch.setattr(Table, "read_months", spy_read_months)
    assert panel.apply(Delivery.read(spark, data_dir)) == MergeReport(changed=2)
    assert (
        scanned_tables.count("current_prices/base")
        == scanned_tables.count("current_generation/base")
        == 1
    )
    assert panel.apply(Delivery.read(spark, data_dir)) == MergeReport()
    assert collect_sorted_rows(
        warehouse.read("current_prices/changes"), "update_id"
    ) == [(1,)]
    assert collect_sorted_rows(
        panel.table.read(),
        "state",
        "price",
        "price_residential",
        "generation_natural_gas",
    ) == [
        ("A", "6.00", "8.00", "3.000"),
        ("B", "7.00", None, None),
    ]


def test_partition_discovery_runs_once_per_write(spark, warehouse, configure):
    configure({"spark.sql.sources.parallelPartitionDiscovery.threshold": "1"})
    table = warehouse.table("months")
    sc = spark.sparkContext
    for year in (2023, 2024):
        table.replace(
            spark.range(1, 4).selectExpr(f"{year} AS year", "id AS month"),
            by_month=["month"],
        )
        sc.setLocalProperty("spark.jobGroup.id", f"listing-{year}")
        dfs = [table.read(), table.read_months([f"{year}02"]), table.read_months([])]
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert [collect_sorted_rows(df) for df in dfs] == [
            [(year, 1), (year, 2), (year, 3)],
            [(year, 2)],
            [],
        ]
        assert len(sc.statusTracker().getJobIdsForGroup(f"listing-{year}")) == 1


def test_panel_is_correct_after_failure_and_overlapping_batches(
    spark, samples, inputs, warehouse, monkeypatch
):
    data_dir = inputs(on_top_of=samples / "sf0.001", **EDGE_CASE_ROWS)
    delivery = Delivery.read(spark, data_dir)
    original_change = KeyedTable.change

    def filter_delivery(condition: str) -> Delivery:
        return Delivery(
            *(
                df.where(condition)
                for df in (delivery.prices, delivery.generation, delivery.weather)
            )
        )

    def fail_on_monthly_weather(table, *args):
        if table.name == "current_weather_monthly":
            raise OSError("Stopped")
        original_change(table, *args)

    panel = CurrentPanel.started_from(warehouse, data_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="Stopped"):
        patch.setattr(KeyedTable, "change", fail_on_monthly_weather)
        panel.apply(filter_delivery("update_id % 3 > 0"))
    assert_same_table(
        panel.table.read(), run_sql(get_definition_sql("state_month_panel"), data_dir)
    )

    panel = CurrentPanel.started_from(warehouse, data_dir)
    panel.apply(filter_delivery("update_id % 3 < 2"))
    panel.apply(filter_delivery("update_id % 3 > 0"))
    assert_same_table(
        panel.table.read(),
        run_sql(get_definition_sql("incremental_summary_refresh"), data_dir),
    )


def test_history_has_one_row_per_price_validity_interval(spark, inputs):
    revisions = [(1, "5.00"), (2, "9"), (2, "6"), (3, None), (4, "6")]
    updates = [
        update(update_id, day, price("A", "2023-01", value))
        for update_id, (day, value) in enumerate(revisions)
    ]
    history = price_revision_history(
        spark, inputs(raw_prices=[price("A", "2023-01", "5")], price_updates=updates)
    )
    assert collect_sorted_rows(
        history.selectExpr("revision", "price", "day(valid_from)", "day(valid_to)")
    ) == [
        (1, "5.00", 1, 3),
        (2, "6.00", 3, 4),
        (3, "6.00", 5, None),
    ]

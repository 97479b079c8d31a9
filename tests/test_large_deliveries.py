"""Tests that update batches with too many keys to broadcast produce the same tables and shuffle few unaffected rows."""

import pytest
from pyspark.sql import DataFrame

from gridpanel.assistant.stored_answers import answers_from_stored_tables
from gridpanel.definitions import get_definition_sql
from gridpanel.incremental.panel import CurrentPanel, Delivery, summary_changes
from gridpanel.incremental.weather import CurrentWeather
from gridpanel.storage.keyed import KeyedTable, Touched
from tests.comparison import assert_same_table, collect_sorted_rows, run_sql
from tests.odd_rows import EDGE_CASE_ROWS
from tests.rows import to_dataframe, generation, price, make_reading, update


@pytest.fixture
def broadcast_limit(monkeypatch, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def set_limit(max_rows: int) -> None:
        for module in ("operators.joins", "storage.keyed"):
            monkeypatch.setattr(f"gridpanel.{module}.BROADCAST_ROW_LIMIT", max_rows)

    return set_limit


@pytest.fixture
def crowded(inputs, broadcast_limit) -> str:
    """Write inputs whose updates saturate the key prefilter, causing many false positives."""
    broadcast_limit(1)
    state_months = list(
        enumerate(
            (f"S{state}", f"2023-0{month}")
            for state in range(40)
            for month in (1, 2, 3)
        )
    )
    updated_keys = [
        (n, state, month)
        for n, (state, month) in state_months[::2]
        if month != "2023-03"
    ]
    tables = {
        "raw_prices": [
            price(*key, str(n), sector)
            for n, key in state_months
            for sector in ("ALL", "RES")
        ],
        "raw_generation": [generation(*key, "3") for _, key in state_months],
        "raw_weather": [
            make_reading(
                state, f"{month}-0{day}", "TAVG", n + day, station=f"{state}-{station}"
            )
            for n, (state, month) in state_months
            for day, station in ((1, 1), (1, 2), (2, 1))
        ],
        "price_updates": [
            update(-n - 1, 1, price(*key, "7" if n % 5 else None))
            for n, *key in updated_keys
        ],
        "generation_updates": [
            update(-n - 1, 1, generation(*key, "4")) for n, *key in updated_keys[::3]
        ],
        "weather_updates": [
            update(
                -2 * n - day,
                1,
                make_reading(state, f"{month}-0{day}", "TAVG", 50 if n % 7 else None),
            )
            for n, state, month in updated_keys
            for day in (1, 2)
        ],
    }
    return inputs(
        **{table: [*rows, *EDGE_CASE_ROWS[table]] for table, rows in tables.items()}
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_table_is_prefiltered_before_shuffle(spark, warehouse, broadcast_limit, capsys):
    broadcast_limit(100)
    table = KeyedTable(warehouse, "numbers", ["id"])
    table.start(df := spark.range(10_000))
    affected_keys = Touched.of(
        spark.range(0, 10_000, 50).selectExpr("int(id) AS id"), ["id"]
    )
    assert "Exchange hashpartitioning" not in get_query_plan(
        affected_keys.candidates(df), capsys
    )
    assert 200 <= affected_keys.candidates(df).count() < 250
    assert "BroadcastHashJoin" in get_query_plan(table.read(affected_keys), capsys)
    assert collect_sorted_rows(table.read(affected_keys)) == collect_sorted_rows(
        affected_keys.rows
    )


def test_prefilter_false_positives_do_not_affect_results(spark, crowded, warehouse):
    panel = CurrentPanel.started_from(warehouse, crowded)
    delivery = Delivery.read(spark, crowded)
    for condition in ("pmod(update_id, 5) < 3", "pmod(update_id, 5) > 1"):
        panel.apply(
            Delivery(
                *(
                    df.where(condition)
                    for df in (delivery.prices, delivery.generation, delivery.weather)
                )
            )
        )
    assert_same_table(
        panel.table.read(),
        run_sql(get_definition_sql("incremental_summary_refresh"), crowded),
    )


def test_same_day_update_does_not_rewrite_stored_correction(spark, warehouse):
    weather = CurrentWeather(warehouse, to_dataframe(spark, "raw_weather", []))
    weather.start_days()
    tmax_update, tmin_update = (
        update(n, 1, make_reading("TX", "2023-01-01", datatype, 40))
        for n, datatype in enumerate(["TMAX", "TMIN"])
    )
    for batch in ([tmax_update], [tmax_update, tmin_update]):
        weather.apply_to_days(to_dataframe(spark, "weather_updates", batch))
    assert collect_sorted_rows(
        warehouse.read(f"{weather.corrections.name}/changes"), "update_id"
    ) == [(0,), (1,)]
    assert collect_sorted_rows(weather.daily.read(), "temperature_avg_f") == [
        ("40.00",)
    ]


def test_change_log_merge_and_aggregation_share_one_shuffle(
    spark, warehouse, broadcast_limit, capsys
):
    broadcast_limit(100)
    df = spark.range(12).selectExpr("id", "id % 3 AS kind", "1 AS amount")
    table = KeyedTable(warehouse, "amounts", ["id"])
    table.start(df)
    table.change(df.where("id < 6").selectExpr("id", "kind", "10 AS amount"))
    table.change(df.where("id = 0").selectExpr("*", "true AS deleted"))
    affected_keys = Touched.of(spark.range(2).toDF("kind"), ["kind"])
    totals = table.read_grouped(affected_keys).groupBy("kind").sum("amount")
    assert get_query_plan(totals, capsys).count("Exchange hashpartitioning") == 1
    assert collect_sorted_rows(totals) == [(0, 12), (1, 22)]


def test_answers_reflect_merge_without_joining_tables_to_change_logs(
    spark, crowded, monkeypatch
):
    original_read = KeyedTable.read
    monkeypatch.setattr(KeyedTable, "read", lambda table: original_read(table))
    expected = run_sql(get_definition_sql("answers_from_stored_tables"), crowded)
    assert_same_table(answers_from_stored_tables(spark, crowded), expected)


def test_summary_changes_avoids_shuffling_raw_tables_by_month(
    spark, crowded, monkeypatch
):
    monkeypatch.delattr(Touched, "among")
    assert_same_table(
        summary_changes(spark, crowded),
        run_sql(get_definition_sql("summary_changes"), crowded),
    )


def test_multi_partition_readings_are_written_by_month_without_shuffle(
    spark, warehouse
):
    num_partitions = spark.sparkContext.defaultParallelism
    readings = [
        make_reading("TX", f"2023-0{i % 2 + 1}-01", "TMAX", i)
        for i in range(40 * num_partitions)
    ]
    undated_reading = make_reading("TX", "unknown", "TMAX", 5)
    weather = CurrentWeather(
        warehouse,
        to_dataframe(spark, "raw_weather", [*readings, undated_reading]).repartition(
            num_partitions
        ),
    )
    original_conf = spark.conf.getAll
    weather.start()
    assert len(weather.readings.read().inputFiles()) == 2 * num_partitions + 1
    assert weather.readings.version().rows_written == len(readings) + 1
    assert weather.readings.read_months(["202302"]).count() == len(readings) // 2
    expected_highs = [
        (None, "5.00"),
        (1, f"{len(readings) - 2}.00"),
        (2, f"{len(readings) - 1}.00"),
    ]
    assert (
        collect_sorted_rows(weather.monthly.read(), "month", "highest_temp_f")
        == expected_highs
    )
    assert spark.conf.getAll == original_conf

"""Test that table writes are atomic and that keyed tables apply changes without a full rewrite."""

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from gridpanel.storage.keyed import KeyedTable, Touched
from gridpanel.storage.tables import TableNotFoundError, Warehouse
from gridpanel.storage.workspace import materialize, measure, get_checkpoint_dir
from tests.comparison import collect_sorted_rows


def create_yearly_df(spark, *rows):
    return spark.createDataFrame(rows, "year int, value string").coalesce(1)


def test_failed_write_is_not_visible_to_readers(spark, warehouse):
    table = warehouse.table("numbers")
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "IF(id = 99, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    with pytest.raises(TableNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_task_retry_does_not_duplicate_or_double_count_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("Executor lost")

    df = spark.range(100, numPartitions=2).mapInArrow(fail_first_attempt, "id bigint")
    assert (
        warehouse.table("numbers").replace(df)
        == warehouse.read("numbers").count()
        == 100
    )
    materialized, metrics = measure(df)
    assert metrics["rows"] == materialized.count() == 100


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_reader_keeps_snapshot_during_overwrite(spark, tmp_path, file_format):
    table = Warehouse(spark, str(tmp_path), file_format).table("numbers")
    assert table.replace(spark.range(1)) == 1
    snapshot = table.read()
    assert table.replace(snapshot.selectExpr("id + 5 AS renamed")) == 1
    assert (
        collect_sorted_rows(snapshot),
        collect_sorted_rows(table.read(), "renamed"),
    ) == ([(0,)], [(5,)])
    assert table.unused_folders() == [f"{table.path}/{table.version(1).parts['all']}"]


def test_second_concurrent_writer_fails_to_publish(spark, warehouse):
    table = warehouse.table("numbers")
    first = table.stage(spark.range(1))
    second = table.stage(spark.range(2))
    table.publish(first)
    with pytest.raises(FileExistsError):
        table.publish(second)
    assert table.read().count() == 1


def test_year_overwrite_preserves_other_partitions(spark, warehouse):
    table = warehouse.table("years")
    table.replace(
        create_yearly_df(spark, (2022, "a"), (2023, "b"), (2024, "c"), (None, "d")),
        by_year=True,
    )
    table.replace_years(create_yearly_df(spark, (2023, "e")), [2023, 2024])
    assert collect_sorted_rows(table.read()) == [(None, "d"), (2022, "a"), (2023, "e")]
    assert table.version(2).parts["2022"] == table.version(1).parts["2022"]
    with pytest.raises(ValueError, match="outside the years"):
        table.replace_years(create_yearly_df(spark, (2022, "f")), [2023])


def test_read_months_prunes_partitions(spark, warehouse, capsys):
    table = warehouse.table("months")
    rows = [(2023, 1, "a"), (2023, 2, "b"), (2024, 1, "c"), (None, None, "d")]
    monthly = spark.createDataFrame(rows, "year int, month int, value string")
    table.replace(monthly.limit(0), by_month=["value"])
    assert collect_sorted_rows(table.read_months(["202301"])) == []
    table.replace(monthly, by_month=["value"])
    pruned = table.read_months(["202301", "202401", "202501"])
    pruned.explain("formatted")
    assert re.search(r"PartitionFilters: \[.*202301", capsys.readouterr().out)
    assert (
        collect_sorted_rows(pruned) == [rows[0], rows[2]]
        and pruned.schema == table.read().schema
    )
    assert (table.read_months([]).count(), table.read_months(None).count()) == (0, 4)


def test_append_overwrites_part_with_same_name(spark, warehouse):
    table = warehouse.table("parts")
    for part, value in (("first", 1), ("second", 2), ("second", 3)):
        table.append(spark.range(value, value + 1), part)
    assert collect_sorted_rows(table.read()) == [(1,), (3,)]


def test_exports_tables_to_catalog(spark, warehouse):
    table = warehouse.table("offered")
    table.replace(spark.range(0))
    warehouse.export("exported", "offered")
    assert collect_sorted_rows(spark.table("exported.offered"), "id") == []
    table.replace(
        create_yearly_df(spark, (2022, "a"), (2023, "b"), (None, "c")), by_year=True
    )
    table.replace_years(create_yearly_df(spark, (2023, "d")), [2023])
    warehouse.export("exported", "offered")
    assert collect_sorted_rows(spark.table("exported.offered")) == [
        (None, "c"),
        (2022, "a"),
        (2023, "d"),
    ]


@pytest.mark.parametrize(("base_rows", "base_is_rewritten"), [(10, True), (400, False)])
def test_keyed_table_applies_upserts_and_deletes_across_compactions(
    spark, warehouse, base_rows, base_is_rewritten
):
    rng, expected = random.Random(5), {year: ["start"] for year in range(base_rows)}
    table = KeyedTable(warehouse, "keyed", ["year"], most_log_parts=3)
    table.start(create_yearly_df(spark, *((year, "start") for year in expected)))
    for step in range(6):
        changes = {
            year: [f"{step}a", f"{step}b"][: rng.randrange(3)]
            for year in rng.sample(range(-3, 6), 4)
        }
        rows = [
            (year, value, not values)
            for year, values in changes.items()
            for value in values or [None]
        ]
        table.change(
            spark.createDataFrame(
                rows, "year int, value string, deleted boolean"
            ).coalesce(1),
            f"run-{step}",
        )
        expected |= changes
        assert collect_sorted_rows(table.read()) == sorted(
            (year, value) for year, values in expected.items() for value in values
        )

    table.compact()
    touched = Touched.of(create_yearly_df(spark, (1, None), (9, None)), ["year"])
    assert collect_sorted_rows(table.read(touched)) == [
        (year, value) for year in (1, 9) for value in expected[year]
    ]
    assert table.last_changed_by("run-5")
    assert (len(warehouse.table("keyed/base").history()) > 1) == base_is_rewritten


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized = materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized.count() == 3
    assert Path(Warehouse(spark).root).parent == checkpoint_dir


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))

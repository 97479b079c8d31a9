"""Test that queries and analyses reuse warehouse or catalog tables instead of rebuilding them."""

import re

import pytest

from gridpanel.analytics.correlations import correlation_by_state
from gridpanel.analytics.prices import mean_price_by_state_year
from gridpanel.analytics.temperature import degree_days
from gridpanel.assistant.query import summary_sql
from gridpanel.assistant.questions import answer_everyday_questions
from gridpanel.incremental.panel import CurrentPanel, Delivery
from gridpanel.plans.catalog import catalog_publish, publish_tables
from gridpanel.plans.refresh import REFRESHED_TABLES, daily_refresh
from gridpanel.plans.summary import read_summary, state_month_summary
from gridpanel.sources.inputs import input_path
from gridpanel.storage.tables import Warehouse
from tests.comparison import assert_same_table, collect_sorted_rows
from tests.rows import to_dataframe, price, update


@pytest.fixture(scope="module")
def refreshed(spark, samples, tmp_path_factory) -> tuple[Warehouse, str]:
    """Return a warehouse published to the catalog and an input directory containing only its raw tables."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    daily_refresh(
        spark, str(samples / "sf0.001"), warehouse.root, namespace="refreshed"
    )
    raw_dir = str(tmp_path_factory.mktemp("inputs"))
    for name in REFRESHED_TABLES[:3]:
        warehouse.read(name).write.parquet(input_path(raw_dir, name))
    return warehouse, raw_dir


@pytest.mark.parametrize("job", [summary_sql, correlation_by_state, degree_days])
def test_stored_tables_give_same_results_without_scanning_raw_tables(
    spark, refreshed, job
):
    warehouse, raw_dir = refreshed
    expected = job(spark, raw_dir).toArrow()
    for data_dir in (warehouse.root, "catalog:refreshed"):
        result = job(spark, data_dir)
        files = " ".join(result.inputFiles())
        assert files and not re.search("/raw_(prices|generation|weather)", files)
        assert_same_table(result, expected)


def test_daily_refresh_publishes_all_tables(spark, refreshed):
    warehouse, _ = refreshed
    for name in REFRESHED_TABLES:
        assert (
            spark.table(f"refreshed.{name}").count()
            == warehouse.table(name).version().rows_written
            > 0
        )


def test_merged_update_is_visible_to_subsequent_queries(spark, inputs, warehouse):
    def run_queries() -> list[float]:
        return [
            summary_sql(
                spark, warehouse.root, "SELECT max(price) FROM state_month_summary"
            ).first()[0],
            answer_everyday_questions(
                spark, warehouse.root, ["Highest price in Texas?"]
            )
            .first()
            .value,
            mean_price_by_state_year(spark, warehouse.root).first().avg_price,
        ]

    price_update = update(1, 1, price("TX", "2023-01", "7"))
    data_dir = inputs(
        raw_prices=[price("TX", "2023-01", "5")], price_updates=[price_update]
    )
    panel = CurrentPanel.started_from(warehouse, data_dir)
    state_month_summary(spark, data_dir, warehouse.root)
    assert run_queries() == [5, 5, 5]
    panel.apply(Delivery.read(spark, data_dir))
    assert run_queries() == [7, 7, 7]


def test_stale_summary_is_ignored(spark, inputs, warehouse):
    state_month_summary(
        spark, inputs(raw_prices=[price("TX", "2023-01", "5")]), warehouse.root
    )
    for name, rows in {
        "raw_prices": [price("TX", "2023-01", "8")],
        "raw_generation": [],
        "raw_weather": [],
    }.items():
        warehouse.store(name, to_dataframe(spark, name, rows))
    assert collect_sorted_rows(read_summary(spark, warehouse.root), "price") == [
        ("8.00",)
    ]


def test_publish_replaces_only_target_tables_and_supports_single_table_builds(
    spark, inputs, warehouse
):
    spark.sql("CREATE NAMESPACE shared")
    spark.range(1).write.saveAsTable("shared.other")
    spark.range(9).write.saveAsTable("shared.clean_prices")
    replaced_files = spark.table("shared.clean_prices").inputFiles()
    totals = catalog_publish(
        spark, inputs(raw_prices=[price("TX", "2023-01", "5")] * 2), namespace="shared"
    )
    assert collect_sorted_rows(totals.where("table_name = 'clean_prices'")) == [
        ("clean_prices", 2023, "price", 2, 2, "10.000")
    ]

    to_dataframe(spark, "raw_prices", [price("CA", "2023-01", "9")]).write.saveAsTable(
        "shared.feed"
    )
    assert publish_tables(
        warehouse, {"raw_prices": "shared.feed"}, "shared", ["clean_prices"]
    ) == {"clean_prices": 1}
    assert publish_tables(warehouse, {}, "shared", ["state_month_summary"]) == {
        "state_month_summary": 1
    }
    assert collect_sorted_rows(
        spark.sql("SELECT state, price FROM shared.state_month_summary")
    ) == [("CA", "9.00")]
    assert (
        spark.table("shared.other").count() == spark.table("shared.feed").count() == 1
    )
    assert spark.read.parquet(*replaced_files).count() == 9
    descriptions = {
        column.name: column.description
        for column in spark.catalog.listColumns("shared.state_month_summary")
    }
    assert "cents per kWh" in descriptions["price"]

"""Test the daily refresh: feed ingestion is all-or-nothing, and failed runs resume table by table."""

from collections import Counter
from datetime import datetime

import pytest

from gridpanel.analytics.prices import newest_prices
from gridpanel.incremental.backfill import (
    BackfillReport,
    backfill,
    prepare_backfill_prices,
)
from gridpanel.plans.refresh import REFRESHED_TABLES, DailyRefresh, daily_refresh
from gridpanel.sources.inputs import read_input
from gridpanel.storage.tables import EmptyTableError, Table
from tests.comparison import collect_sorted_rows
from tests.rows import make_monthly_body, page, make_weather_page

RUN_TIME = datetime(2026, 7, 2)


def make_price_page(*prices: tuple[str, str, str]) -> dict:
    records = [
        dict(zip(("stateid", "period", "price"), fields), sectorid="ALL")
        for fields in prices
    ]
    return page(1, 0, make_monthly_body(records), page_size=9)


@pytest.fixture
def landed(inputs):
    gas_record = {
        "period": "2023-01",
        "location": "TX",
        "sectorid": "99",
        "fueltypeid": "NG",
        "generation": "4",
    }
    defaults = {
        "price_pages": [
            make_price_page(
                ("TX", "2022-01", "8"), ("TX", "2023-01", "9"), ("CA", "2023-01", "20")
            )
        ],
        "generation_pages": [page(1, 0, make_monthly_body([gas_record]))],
        "weather_pages": [
            make_weather_page(
                1, [{"date": "2023-01-05", "datatype": "TAVG", "value": 40}]
            )
        ],
        "stations": [{"station_id": "TX-1", "state": "TX"}],
    }
    return lambda **overrides: inputs(**defaults | overrides)


@pytest.fixture
def failures(monkeypatch):
    """Inject failures into Table.publish and return a counter of remaining failures per table."""
    remaining = Counter()
    original_publish = Table.publish

    def flaky_publish(table, version):
        if remaining[table.name] > 0:
            remaining[table.name] -= 1
            raise OSError(f"Cannot write {table.name}")
        return original_publish(table, version)

    monkeypatch.setattr(Table, "publish", flaky_publish)
    return remaining


def test_failed_refresh_resumes_without_rewriting_tables(warehouse, landed, failures):
    refresh = DailyRefresh(warehouse, landed(), RUN_TIME)
    failures.update(clean_prices=1, weather_daily=2)
    with pytest.raises(OSError, match="weather_daily"):
        refresh.run()
    unpublished = [
        name for name in REFRESHED_TABLES if not warehouse.table(name).exists()
    ]
    assert unpublished == ["weather_daily", "weather_monthly", "state_month_summary"]

    assert list(refresh.run().values()) == [3, 1, 1, 3, 1, 1, 1, 3]
    assert [len(warehouse.table(name).history()) for name in REFRESHED_TABLES] == [
        1
    ] * 8


def test_refresh_overwrites_all_tables_unless_a_feed_is_empty(spark, warehouse, landed):
    daily_refresh(spark, landed(), warehouse.root)
    new_prices = [make_price_page(("TX", "2023-01", "11"))]
    with pytest.raises(EmptyTableError):
        daily_refresh(
            spark,
            landed(price_pages=new_prices, weather_pages=[make_weather_page(1, "{}")]),
            warehouse.root,
        )
    assert [len(warehouse.table(name).history()) for name in REFRESHED_TABLES] == [
        1
    ] * 8

    summary = daily_refresh(spark, landed(price_pages=new_prices), warehouse.root)
    assert collect_sorted_rows(
        summary, "state", "price", "avg_temp_f", "generation_natural_gas"
    ) == [("TX", "11.00", "40.00", "4.000")]
    assert collect_sorted_rows(newest_prices(spark, warehouse.root), "price") == [
        ("11.00",)
    ]


def test_backfill_overwrites_only_reloaded_states_in_target_year(
    spark, warehouse, landed
):
    daily_refresh(spark, landed(), warehouse.root)
    table = warehouse.table("clean_prices")
    data_dir = landed(
        price_pages=[
            make_price_page(
                ("TX", "2023-05", "1"), ("TX", "2023-06", "2"), ("TX", "2022-01", "3")
            )
        ]
    )
    pages = read_input(spark, data_dir, "price_pages")
    new_prices = prepare_backfill_prices(pages, 2023)
    assert [backfill(table, new_prices, 2023) for _ in range(2)] == [
        BackfillReport(1, 2),
        BackfillReport(2, 2),
    ]
    assert backfill(
        table, prepare_backfill_prices(pages, 2021), 2021
    ) == BackfillReport(0, 0)
    assert collect_sorted_rows(table.read(), "state", "period", "price") == [
        ("CA", "2023-01", "20.00"),
        ("TX", "2022-01", "8.00"),
        ("TX", "2023-05", "1.00"),
        ("TX", "2023-06", "2.00"),
    ]
    assert table.version().parts["2022"] == table.version(1).parts["2022"]

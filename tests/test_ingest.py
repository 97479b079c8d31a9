"""Tests for selecting and decoding landed pages. The corrupt response bodies are synthetic."""

import json
import random

import pytest

from gridpanel.plans.ingest import ingest_generation, ingest_prices, ingest_weather
from gridpanel.schemas import MONTHLY_FEEDS, PRICES
from gridpanel.sources.landed_files import load_weather_files
from gridpanel.sources.paging import LandedLoads, decode_records
from gridpanel.sources.weather_pages import find_skipped_requests
from gridpanel.storage.tables import EmptyTableError, SchemaChangeError
from tests.comparison import collect_sorted_rows
from tests.rows import to_dataframe, make_monthly_body, page, make_weather_page


def make_letters_body(letters: str, total: object = None) -> str:
    """Build a response body with one record per letter."""
    return make_monthly_body([{"period": letter} for letter in letters], total)


def simulate_pagination(pages: list[dict], guarded: bool) -> str:
    """Return the letters a client would accept when paging through one load sequentially."""
    latest_by_offset = {
        page["page_offset"]: page
        for page in sorted(pages, key=lambda page: page["page_id"])
    }
    accepted, seen_first_letters = "", set()
    for _, page in sorted(latest_by_offset.items()):
        if page["body"] is None or (guarded and page["status"] != 200):
            return ""
        response = json.loads(page["body"])["response"]
        letters = "".join(record["period"] for record in response["data"])
        if guarded and letters[:1] in seen_first_letters:
            break
        accepted += letters
        seen_first_letters.add(letters[:1])
        if len(letters) < page["page_size"] or (
            guarded and len(accepted) >= int(response.get("total", 99))
        ):
            break
    return accepted


@pytest.mark.parametrize("feed", MONTHLY_FEEDS, ids=lambda feed: feed.name)
def test_out_of_order_pages_match_sequential_pagination(spark, feed):
    rng, loads = random.Random(3), {}
    for page_id in range(1500):
        letters = "".join(rng.choices("abcdefgh", k=rng.choice([0, 1, 3] + [2] * 12)))
        body = (
            None
            if rng.random() < 0.05
            else make_letters_body(letters, rng.choice([None, None, 6, "8"]))
        )
        status, load_id = (
            rng.choice([200] * 20 + [500, None]),
            f"load-{rng.randrange(200)}",
        )
        loads.setdefault(load_id, []).append(
            page(page_id, 2 * rng.randrange(6), body, status=status, load_id=load_id)
        )
    pages_df = to_dataframe(
        spark, feed.pages_table, [page for pages in loads.values() for page in pages]
    )

    actual = dict.fromkeys(loads, "")
    records = LandedLoads.of(pages_df, feed).records()
    for load_id, *_, letter in collect_sorted_rows(
        records, "load_id", "page_offset", "record_index", "period"
    ):
        actual[load_id] += letter
    assert actual == {
        load_id: simulate_pagination(pages, feed.guarded)
        for load_id, pages in loads.items()
    }


def test_duplicate_first_record_detection_ignores_field_order(spark, inputs):
    original = {"period": "a", "note": "1"}
    reordered = {"note": "1", "period": "a"}
    different = {"period": "a", "note": "2"}
    pages = [
        page(i, 2 * i, make_monthly_body([record, {}]))
        for i, record in enumerate([original, different, reordered])
    ]
    assert set(
        collect_sorted_rows(
            ingest_generation(spark, inputs(generation_pages=pages)), "page_offset"
        )
    ) == {(0,), (2,)}


def test_decode_preserves_raw_text_and_stores_unknown_fields_in_extra(spark):
    body = r"""{"response": {"total": 2, "data": [
        {"price": 9.10, "price-units": "a: 1.50, \"b\": 2.0", "Price": 1E+2},
        {"note": "ends in \\", "price":
            -0.500, "stateid": null}]}}"""
    records = decode_records(
        to_dataframe(spark, "price_pages", [page(1, 0, body)]), PRICES
    ).orderBy("record_index")
    assert [
        (row.price, row.price_units, row.stateid, row.extra)
        for row in records.collect()
    ] == [
        ("9.10", 'a: 1.50, "b": 2.0', None, {"Price": "1E+2"}),
        ("-0.500", None, None, {"note": "ends in \\"}),
    ]


def test_decodes_large_page_without_truncation(spark):
    body = make_monthly_body([{"price": 1.5, "footnote": '"é\n' * 40}] * 5000)
    records = decode_records(
        to_dataframe(spark, "price_pages", [page(1, 0, body)]), PRICES
    )
    assert (
        records.where("price = '1.5' AND length(extra.footnote) = 120").count() == 5000
    )


def test_failed_loads_are_recorded_with_their_cause(spark, inputs, warehouse):
    bodies = {
        "good": make_letters_body("a"),
        "silent": None,
        "html": "<html>Bad gateway</html>",
        "cut": make_letters_body("a")[:-1],
        "trailing": make_letters_body("a") + " and more",
        "quotes": make_letters_body("a").replace('"', "'"),
        "error": '{"error": "over the limit"}',
    }
    pages = [
        page(page_id, 0, body, load_id=load_id)
        for page_id, (load_id, body) in enumerate(bodies.items())
    ]
    pages.append(page(99, 0, make_letters_body("a"), load_id="status", status=500))
    assert collect_sorted_rows(
        ingest_generation(spark, inputs(generation_pages=pages), warehouse.root),
        "load_id",
    ) == [("good",)]
    assert dict(
        collect_sorted_rows(
            warehouse.read("failed_generation_loads"), "load_id", "cause"
        )
    ) == {
        **dict.fromkeys(("html", "cut", "trailing", "quotes"), "invalid_json"),
        "silent": "no_response",
        "error": "no_record_array",
        "status": "http_status",
    }


def test_empty_feed_does_not_overwrite_table(spark, inputs, warehouse):
    ingest_prices(
        spark, inputs(price_pages=[page(1, 0, make_letters_body("a"))]), warehouse.root
    )
    with pytest.raises(EmptyTableError):
        ingest_prices(
            spark,
            inputs(price_pages=[page(1, 0, make_letters_body(""))]),
            warehouse.root,
        )
    assert collect_sorted_rows(warehouse.read("raw_prices"), "period") == [("a",)]


def test_only_generation_table_enforces_schema(spark, inputs, warehouse):
    data_dir = inputs(
        price_pages=[page(1, 0, make_letters_body("a"))],
        generation_pages=[page(1, 0, make_letters_body("a"))],
    )
    for table in ("raw_prices", "raw_generation"):
        warehouse.store(table, spark.range(1))
    assert ingest_prices(spark, data_dir, warehouse.root).count() == 1
    with pytest.raises(SchemaChangeError):
        ingest_generation(spark, data_dir, warehouse.root)
    assert collect_sorted_rows(warehouse.read("raw_generation")) == [(0,)]


def test_weather_uses_requested_state_and_records_skipped_requests(
    spark, inputs, warehouse
):
    records = [{"station": "CA-1", "state": "CA", "value": 1}, {"value": "2"}, 7]
    pages = [
        make_weather_page(1, records),
        make_weather_page(2, records, status=503),
        make_weather_page(3, '{"results": ['),
        make_weather_page(4, None, status=None, error="timed out"),
        make_weather_page(5, "{}"),
        make_weather_page(6, records, station="unlisted"),
    ]
    data_dir = inputs(
        weather_pages=pages, stations=[{"station_id": "TX-1", "state": "TX"}]
    )
    assert collect_sorted_rows(
        ingest_weather(spark, data_dir, warehouse.root),
        "page_id",
        "record_index",
        "state",
        "value",
    ) == [
        (1, 0, "TX", 1.0),
        (1, 1, "TX", None),
        (1, 2, "TX", None),
    ]
    assert collect_sorted_rows(
        warehouse.read("skipped_weather_requests"), "page_id", "reason", "error"
    ) == [
        (2, "http_status", None),
        (3, "bad_body", None),
        (4, "no_response", "timed out"),
    ]


def test_unreadable_files_are_quarantined(warehouse, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landed")
    body = json.dumps(
        {
            "results": [
                {"date": day} for day in ("2023-01-09T00", "2023-02-30", "2023-01-02")
            ]
        },
        indent=1,
    )
    for i, content in enumerate(
        [body.encode(), b"{}", b"", b"<html>", b'{"a": "\xff"}']
    ):
        (landing_dir / f"{i}.json").write_bytes(content)
    assert collect_sorted_rows(load_weather_files(warehouse, str(landing_dir))) == [
        (0, True, 3, "2023-01-02", "2023-01-09"),
        (1, True, 0, None, None),
        *((i, False, None, None, None) for i in (2, 3, 4)),
    ]
    assert collect_sorted_rows(warehouse.read("unreadable_weather_files")) == [
        ("2.json",),
        ("3.json",),
        ("4.json",),
    ]
    assert (
        collect_sorted_rows(warehouse.read("weather_file_records"), "file_name")
        == [("0.json",)] * 3
    )


def test_many_small_files_are_loaded_by_few_tasks(
    spark, warehouse, tmp_path_factory, configure
):
    configure({"spark.sql.files.openCostInBytes": "4m"})
    landing_dir = tmp_path_factory.mktemp("landed")
    cores = spark.sparkContext.defaultParallelism
    for i in range(100 * cores):
        (landing_dir / f"{i}.json").write_text(json.dumps({"results": [{"value": i}]}))
    assert (
        collect_sorted_rows(load_weather_files(warehouse, str(landing_dir)), "records")
        == [(1,)] * 100 * cores
    )
    assert len(warehouse.read("weather_file_records").inputFiles()) <= cores


@pytest.mark.parametrize("tail", [',"request":{}', ",{}", '],"more":[1', "}", " null"])
def test_json_body_with_trailing_content_is_invalid(spark, tail):
    price_pages = to_dataframe(
        spark, "price_pages", [page(1, 0, make_letters_body("a") + tail)]
    )
    assert collect_sorted_rows(
        LandedLoads.of(price_pages, PRICES).failures(), "cause"
    ) == [("invalid_json",)]
    weather_pages = to_dataframe(
        spark,
        "weather_pages",
        [make_weather_page(1, '{"results": [{"value": 1}]}' + tail)],
    )
    assert collect_sorted_rows(find_skipped_requests(weather_pages), "reason") == [
        ("bad_body",)
    ]


def test_weather_string_fields_preserve_numeric_literals(spark, inputs):
    body = r'{"results": [{"attributes": 1.50, "station": "\"date\": 2.0", "value": 1.50}]}'
    data_dir = inputs(
        weather_pages=[make_weather_page(1, body)],
        stations=[{"station_id": "TX-1", "state": "TX"}],
    )
    assert collect_sorted_rows(
        ingest_weather(spark, data_dir), "attributes", "station", "value"
    ) == [("1.50", '"date": 2.0', 1.5)]

"""Tests for fetching from in-process stub feeds. The API key is a dummy value."""

import io
import json
import os
import time
import urllib.error
import urllib.request
from datetime import date, timedelta
from itertools import pairwise
from urllib.parse import urlencode

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from gridpanel.audits.loads import find_outstanding_requests
from gridpanel.plans.refresh import daily_refresh
from gridpanel.schemas import GENERATION, MONTHLY_FEEDS, PRICES
from gridpanel.sources.client import Client, Request, http_get
from gridpanel.sources.fetch import (
    GENERATION_QUERY,
    FeedError,
    MonthlyQuery,
    fetch_monthly_feed,
    fetch_weather,
    land_feeds,
    land_weather,
)
from gridpanel.sources.inputs import read_input
from gridpanel.sources.stations import build_half_year_requests, us_stations
from gridpanel.sources.weather_pages import extract_weather_records
from tests.comparison import collect_sorted_rows
from tests.rows import to_dataframe, make_weather_page

API_KEY = "made up/key"


def make_client(send) -> Client:
    return Client(API_KEY, send, connections=2, interval=0, backoff=0)


def make_monthly_feed(
    size: int, total: int | None, bad_response: tuple[int, str] | None = None
):
    """Stub a feed of numbered records that echoes each request. If set, ``bad_response`` replaces the second page."""

    def send(request: Request) -> tuple[int, str]:
        offset = request.parameters["offset"]
        length = request.parameters["length"]
        data = [{"period": f"{i:02d}"} for i in range(size)[offset : offset + length]]
        body = json.dumps(
            {"response": {"total": total, "data": data}, "request": request.parameters}
        )
        return bad_response if bad_response and offset == length else (200, body)

    return send


def make_duplicate_feed(size: int):
    """Stub a feed of ``size`` identical records."""

    def send(request: Request) -> tuple[int, str]:
        data = [{"period": "2023-01"}] * min(
            size - request.parameters["offset"], request.parameters["length"]
        )
        return 200, json.dumps({"response": {"total": size, "data": data}})

    return send


def override_params(send, **overrides):
    """Wrap a stub feed to override the given parameters on every request."""
    return lambda request: send(
        Request(request.url, request.parameters | overrides, request.headers)
    )


def make_weather_feed(down: str | None = None):
    """Stub a feed with complete daily readings. Requests for the ``down`` station time out."""

    def send(request: Request) -> tuple[int, str]:
        params = request.parameters
        if params["stationid"] == down:
            raise TimeoutError(f"No answer to {urlencode(request.headers)}")
        start = date.fromisoformat(params["startdate"])
        end = date.fromisoformat(params["enddate"])
        days = [str(start + timedelta(i)) for i in range((end - start).days + 1)]
        records = [
            {"date": day, "datatype": datatype, "value": 1}
            for day in days
            for datatype in params["datatypeid"]
        ]
        return 200, json.dumps(
            {"results": records[params["offset"] :][: params["limit"]]}
        )

    return send


@pytest.fixture
def stations(spark):
    return to_dataframe(
        spark,
        "stations",
        [{"station_id": f"{state}-1", "state": state} for state in ("CA", "TX")],
    )


@pytest.mark.parametrize(
    ("feed", "size", "total"),
    [(PRICES, 9, 9), (PRICES, 10, 4), (GENERATION, 9, 9), (GENERATION, 7, None)],
)
def test_fetches_each_record_once_regardless_of_reported_total(
    spark, tmp_path, feed, size, total
):
    query = MonthlyQuery(feed, "feed", page_size=3)
    records = fetch_monthly_feed(
        spark, make_client(make_monthly_feed(size, total)), query, str(tmp_path)
    )
    assert collect_sorted_rows(records, "period") == [
        (f"{i:02d}",) for i in range(size)
    ]
    assert API_KEY not in str(
        read_input(spark, str(tmp_path), feed.pages_table).collect()
    )


def test_keeps_source_duplicates_spanning_full_pages(spark, tmp_path):
    query = MonthlyQuery(GENERATION, "feed", page_size=3)
    assert (
        fetch_monthly_feed(
            spark, make_client(make_duplicate_feed(9)), query, str(tmp_path)
        ).count()
        == 9
    )


def test_land_feeds_raises_if_refresh_would_lose_records(stations, tmp_path):
    with pytest.raises(FeedError, match="would lose records"):
        land_feeds(
            stations.limit(0),
            make_client(make_duplicate_feed(5_001)),
            make_client(make_weather_feed()),
            str(tmp_path),
        )


def test_task_retry_does_not_duplicate_pages(spark, tmp_path):
    stub_feed = make_monthly_feed(20, 20)

    def send(request: Request) -> tuple[int, str]:
        if request.parameters["offset"] == 9 and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return stub_feed(request)

    records = fetch_monthly_feed(
        spark,
        make_client(send),
        MonthlyQuery(PRICES, "feed", page_size=3),
        str(tmp_path),
    )
    assert records.count() == 20
    landed_pages = read_input(spark, str(tmp_path), "price_pages")
    assert collect_sorted_rows(landed_pages, "page_offset") == [
        (offset,) for offset in range(0, 20, 3)
    ]


@pytest.mark.parametrize(
    ("feed", "send", "message"),
    [
        (
            PRICES,
            make_monthly_feed(9, 9, (200, '{"error": "no"}')),
            "no_record_array at offset 3",
        ),
        (
            GENERATION,
            make_monthly_feed(9, 9, (404, '{"response": {"data": []}}')),
            "http_status at offset 3",
        ),
        (GENERATION, make_monthly_feed(4, 9), "ended after 4 of 9 records"),
        (
            PRICES,
            make_monthly_feed(9, 9, (200, '{"response": {"data": [{}]}}')),
            "ended after 4 of 9 records",
        ),
        (
            PRICES,
            override_params(make_monthly_feed(9, 9), length=2),
            "ended after 2 of 9 records",
        ),
        (
            PRICES,
            override_params(make_monthly_feed(9, None), length=2),
            "does not confirm",
        ),
        (PRICES, override_params(make_monthly_feed(9, 9), offset=0), "same page"),
        (
            GENERATION,
            override_params(make_monthly_feed(8, 8), offset=0),
            "ended after 9 of 8 records",
        ),
        (
            GENERATION,
            override_params(make_monthly_feed(9, 9), offset=0),
            "does not confirm",
        ),
        (
            GENERATION,
            override_params(make_monthly_feed(9, None), offset=0),
            "same page",
        ),
    ],
)
def test_incomplete_load_raises_feed_error(spark, tmp_path, feed, send, message):
    with pytest.raises(FeedError, match=message):
        fetch_monthly_feed(
            spark,
            make_client(send),
            MonthlyQuery(feed, "feed", page_size=3),
            str(tmp_path),
        )


@pytest.mark.parametrize("feed", MONTHLY_FEEDS, ids=lambda feed: feed.name)
def test_requests_sort_by_all_key_columns(feed):
    params = MonthlyQuery(feed, "feed").request(API_KEY, 0).parameters
    assert [
        value for name, value in params.items() if name.endswith("[column]")
    ] == list(feed.record_fields[:-2])


def test_generation_requests_include_filters():
    params = GENERATION_QUERY.request(API_KEY, 5000).parameters
    assert (params["start"], params["offset"], params["length"]) == (
        "2020-01",
        5000,
        5000,
    )
    assert params["facets[sectorid][]"] == ["99"]
    assert params["facets[fueltypeid][]"] == ["NG", "COL", "NUC", "SUN", "WND", "HYC"]


def test_partially_landed_half_year_reports_missing_date_ranges(spark, stations):
    def make_window_page(
        page_id: int, station: str, start_month: int, end_month: int, **overrides
    ) -> dict:
        window = {
            "window_start": date(2023, start_month, 1),
            "window_end": date(2023, end_month, 1),
        }
        return make_weather_page(page_id, [], station, **window, **overrides)

    pages = [
        make_window_page(1, "TX-1", 1, 2),
        make_window_page(2, "TX-1", 3, 4, status=503),
    ]
    pages += [
        make_window_page(3, "CA-1", 1, 2, status=503),
        make_window_page(4, "CA-1", 1, 6),
    ]
    plan = build_half_year_requests(stations, date(2023, 1, 1), date(2023, 6, 14))
    assert collect_sorted_rows(
        find_outstanding_requests(
            to_dataframe(spark, "weather_pages", pages), plan
        ).drop("state")
    ) == [
        ("CA-1", "2023-06-02", "2023-06-14", 0, "never_requested"),
        ("TX-1", "2023-02-02", "2023-02-28", 0, "never_requested"),
        ("TX-1", "2023-03-01", "2023-04-01", 0, "failed"),
        ("TX-1", "2023-04-02", "2023-06-14", 0, "never_requested"),
    ]


def test_weather_paginates_and_backfills_outstanding_requests(
    spark, stations, tmp_path
):
    initial_dir = str(tmp_path / "first")
    backfill_dir = str(tmp_path / "second")
    half_year = (date(2023, 7, 1), date(2023, 12, 31))
    readings = fetch_weather(
        stations, make_client(make_weather_feed(down="CA-1")), initial_dir, *half_year
    )
    assert collect_sorted_rows(
        readings.dropDuplicates(["date", "datatype"]).groupBy("state").count()
    ) == [("TX", 184 * 6)]
    assert readings.count() == 184 * 6

    pages = read_input(spark, initial_dir, "weather_pages")
    plan = build_half_year_requests(stations, *half_year)
    assert (
        collect_sorted_rows(pages.where("status IS NULL"), "error")
        == [("TimeoutError: No answer to token=[access key]",)] * 3
    )
    outstanding = find_outstanding_requests(pages.where("page_offset = 0"), plan)
    assert collect_sorted_rows(outstanding, "station_id", "page_offset", "reason") == [
        ("CA-1", 0, "failed"),
        ("TX-1", 1000, "truncated"),
    ]
    backfilled = land_weather(
        outstanding, make_client(make_weather_feed()), backfill_dir
    )
    assert collect_sorted_rows(backfilled, "station_id", "page_offset") == [
        ("CA-1", 0),
        ("CA-1", 1000),
        ("TX-1", 1000),
    ]


def test_fetches_all_pages_of_half_year_across_multiple_rounds(stations, tmp_path):
    plan = build_half_year_requests(stations, date(2023, 7, 1), date(2023, 12, 31))
    pages = land_weather(
        plan, make_client(make_weather_feed()), str(tmp_path), page_size=6
    )
    readings = collect_sorted_rows(
        extract_weather_records(pages, stations), "state", "date", "datatype"
    )
    assert len(readings) == len(set(readings)) == 2 * 184 * 6
    assert pages.select("page_id").distinct().count() == pages.count() < 1.5 * 2 * 184


def test_short_window_load_scans_stations_once_and_skips_page_digest(
    spark, tmp_path, monkeypatch
):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(station):
        read_count.add(1)
        return station

    monkeypatch.delattr("gridpanel.sources.fetch.digest_weather_pages")
    stations = spark.range(2).select(
        count_reads(F.col("id").cast("string")).alias("station_id"),
        F.expr("'TX' AS state"),
    )
    readings = fetch_weather(
        stations,
        make_client(make_weather_feed()),
        str(tmp_path),
        date(2023, 7, 1),
        date(2023, 12, 31),
    )
    assert (readings.count(), read_count.value) == (2 * 184 * 6, 2)


@pytest.mark.parametrize(
    ("days", "first_offset", "pages"),
    [(15, 0, 16), (16, 0, 17), (17, 6, 17), (20, 96, 5)],
)
def test_paginates_to_empty_page_near_batch_boundary(
    stations, tmp_path, days, first_offset, pages
):
    plan = build_half_year_requests(
        stations.where("state = 'TX'"), date(2023, 7, 1), date(2023, 7, days)
    )
    resumed_plan = plan.withColumn("page_offset", F.lit(first_offset).cast("bigint"))
    landed_pages = land_weather(
        resumed_plan, make_client(make_weather_feed()), str(tmp_path), page_size=6
    )
    offsets = collect_sorted_rows(
        landed_pages.where(F.col("page_offset") <= 6 * days), "page_offset"
    )
    assert sorted(offsets) == [(first_offset + 6 * page,) for page in range(pages)]


@pytest.mark.parametrize(
    ("listed", "readings"), [([], 0), ([None, "TX-1"], 6), (["TX-1", "TX-1"], 24)]
)
def test_fetch_weather_with_empty_null_or_duplicate_stations(
    spark, tmp_path, listed, readings
):
    stations = to_dataframe(
        spark,
        "stations",
        [{"station_id": station, "state": "TX"} for station in listed],
    )
    day = date(2023, 7, 1)
    assert (
        fetch_weather(
            stations, make_client(make_weather_feed()), str(tmp_path), day, day
        ).count()
        == readings
    )


def test_station_lookup_avoids_sort_merge_join(spark, stations, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    records = extract_weather_records(
        to_dataframe(spark, "weather_pages", [make_weather_page(1, [{"value": 1}])]),
        stations,
    )
    records.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert collect_sorted_rows(records, "state", "value") == [("TX", 1)]


def test_daily_refresh_runs_on_landed_feeds(spark, stations, tmp_path):
    def energy_feed(request: Request) -> tuple[int, str]:
        price = {"stateid": "TX", "sectorid": "ALL", "price": "9.5"}
        gas = {
            "location": "TX",
            "sectorid": "99",
            "fueltypeid": "NG",
            "generation": "4",
        }
        record = {
            "period": request.parameters["start"],
            **(price if request.parameters["data[0]"] == "price" else gas),
        }
        return 200, json.dumps({"response": {"total": "1", "data": [record]}})

    land_feeds(
        stations,
        make_client(energy_feed),
        make_client(make_weather_feed()),
        str(tmp_path),
        date(2023, 2, 1),
        date(2023, 2, 28),
    )
    summary = daily_refresh(spark, str(tmp_path))
    assert collect_sorted_rows(
        summary, "state", "month", "price", "days_with_snow", "generation_natural_gas"
    ) == [("TX", 2, "9.50", 28, "4.000")]


@pytest.mark.parametrize(
    ("answers", "tried"), [([429, 503, 200], 3), ([404, 200], 1), ([500] * 9, 3)]
)
def test_retries_only_rate_limit_and_server_error_statuses(answers, tried):
    statuses = iter(answers)
    responses = make_client(lambda _: (next(statuses), "")).responses(
        Request("feed", {}, {}), connection=0
    )
    assert [response.status for response in responses] == answers[:tried]


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(request: urllib.request.Request, timeout: float):
        body = f"{request.full_url} {request.get_header('Token')} {timeout}"
        raise urllib.error.HTTPError(
            request.full_url, 429, "Too many requests", {}, io.BytesIO(body.encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    response = http_get(
        Request("https://feed.invalid/data", {"kind": ["a", "b"]}, {"token": "t"})
    )
    assert response == (429, "https://feed.invalid/data?kind=a&kind=b t 30")


def test_rate_limit_is_shared_across_connections(monkeypatch):
    clock, send_times = [0.0], []
    monkeypatch.setattr(time, "time", lambda: clock[0])
    monkeypatch.setattr(
        time, "sleep", lambda seconds: clock.append(clock.pop() + seconds)
    )

    def send(_: Request) -> tuple[int, str]:
        send_times.append(time.time())
        time.sleep(0.03)
        return 200, ""

    client = Client(API_KEY, send, connections=3, interval=0.2)
    for connection in range(3):
        clock[0] = 100.05
        for _ in range(5):
            list(client.responses(Request("feed", {}, {}), connection))
    assert [
        later - earlier for earlier, later in pairwise(sorted(send_times))
    ] == pytest.approx([0.2] * 14)


def test_half_year_windows_are_clipped_to_date_range(stations):
    plan = build_half_year_requests(
        stations.where("state = 'TX'"), date(2023, 5, 31), date(2024, 1, 1)
    )
    assert collect_sorted_rows(plan, "window_start", "window_end") == [
        ("2023-05-31", "2023-06-30"),
        ("2023-07-01", "2023-12-31"),
        ("2024-01-01", "2024-01-01"),
    ]
    with pytest.raises(ValueError, match="before it starts"):
        build_half_year_requests(stations, date(2024, 1, 1), date(2023, 1, 1))


def test_each_state_has_a_unique_station(spark):
    stations, states = zip(*collect_sorted_rows(us_stations(spark)))
    assert len(set(stations)) == len(set(states)) == 50

"""Fetch the feeds on executors and land every raw response before decoding.

The landing directory has the same layout as an input directory, so the daily refresh can read it directly. A
retried task resends its requests, but only one attempt's files are committed, so no page is duplicated.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from datetime import date
from itertools import batched, count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridpanel.concurrency import run_concurrently
from gridpanel.schemas import (
    DATATYPE_COLUMNS,
    FUEL_COLUMNS,
    GENERATION,
    INPUT_SCHEMAS,
    OVERALL_GENERATION_SECTOR,
    PRICES,
    MonthlyFeed,
)
from gridpanel.sources.client import Client, Request, Response
from gridpanel.sources.inputs import input_path, read_input
from gridpanel.sources.paging import LandedLoads, summarize_pages
from gridpanel.sources.stations import FIRST_DAY, LAST_DAY, build_half_year_requests
from gridpanel.sources.weather_pages import (
    digest_weather_pages,
    extract_weather_records,
)
from gridpanel.storage.workspace import measure

# Public endpoints and maximum page sizes of the three feeds.
PRICE_URL = "https://api.eia.gov/v2/electricity/retail-sales/data/"
GENERATION_URL = (
    "https://api.eia.gov/v2/electricity/electric-power-operational-data/data/"
)
WEATHER_URL = "https://www.ncei.noaa.gov/cdo-web/api/v2/data"
MONTHLY_PAGE_SIZE = 5000
WEATHER_PAGE_SIZE = 1000

FIRST_PERIOD = "2020-01"

# How many weather pages a task fetches sequentially, and the factor by which each wave extends a window's range.
PAGES_PER_RANGE = 16
WAVE_GROWTH_FACTOR = 8
PAGES_PER_ROW_GROUP = 128
PAGES_PER_BATCH = 16


class FeedError(RuntimeError):
    """Raised when a load fails or cannot be verified to contain each feed record exactly once."""


@dataclass(frozen=True)
class MonthlyQuery:
    """Query for an offset-paginated feed, filtered to periods from ``start`` and the codes in ``facets``."""

    feed: MonthlyFeed
    url: str
    facets: dict[str, list[str]] = field(default_factory=dict)
    start: str = FIRST_PERIOD
    page_size: int = MONTHLY_PAGE_SIZE

    def request(self, access_key: str, offset: int) -> Request:
        parameters = {
            "api_key": access_key,
            "frequency": "monthly",
            "data[0]": self.feed.measure,
        }
        parameters |= {"start": self.start, "offset": offset, "length": self.page_size}
        parameters |= {
            f"facets[{name}][]": codes for name, codes in self.facets.items()
        }
        # Sort by the full key; otherwise the order is not stable across requests.
        for index, name in enumerate(
            ("period", self.feed.place_field, *self.feed.code_fields)
        ):
            parameters |= {
                f"sort[{index}][column]": name,
                f"sort[{index}][direction]": "asc",
            }
        return Request(self.url, parameters, {})


PRICE_QUERY = MonthlyQuery(PRICES, PRICE_URL)
GENERATION_QUERY = MonthlyQuery(
    GENERATION,
    GENERATION_URL,
    {"sectorid": [OVERALL_GENERATION_SECTOR], "fueltypeid": list(FUEL_COLUMNS)},
)


def fetch_monthly_feed(
    spark: SparkSession, client: Client, query: MonthlyQuery, landing_dir: str
) -> DataFrame:
    """Land all pages of an offset-paginated feed and return their records, or raise ``FeedError``.

    The total on the first page determines which offsets to fetch in parallel. If it is missing or too low,
    further waves double the offset range until the feed ends. Unless an empty page, or a short page that
    reaches the total, confirms the end, one extra request is sent and must return no records.
    """
    table = query.feed.pages_table
    load_id = uuid.uuid4().hex

    def fetch_page(row: dict, connection: int) -> Iterator[dict]:
        offset = row["id"]
        page = {"load_id": load_id, "page_offset": offset, "page_size": query.page_size}
        for attempt, response in enumerate(
            client.responses(query.request(client.access_key, offset), connection)
        ):
            yield {
                "page_id": offset // query.page_size * client.attempts + attempt,
                **page,
                **response._asdict(),
            }

    def land_pages(
        offset: int, num_pages: int, output_dir: str = landing_dir
    ) -> DataFrame:
        if num_pages:
            end_offset = offset + num_pages * query.page_size
            offsets = spark.range(
                offset, end_offset, query.page_size, min(client.connections, num_pages)
            )
            _write_pages(
                _fetch_pages(offsets, fetch_page, table),
                input_path(output_dir, table),
                starts_load=not offset,
            )
        return read_input(spark, output_dir, table)

    total = (
        land_pages(0, 1)
        .selectExpr(
            "max(try_cast(get_json_object(body, '$.response.total') AS bigint))"
        )
        .first()[0]
    )
    # A guarded load ends at its reported total; an unguarded one needs a short (possibly empty) page.
    last_offset = max((total or 0) - (1 if query.feed.guarded else 0), 0)
    start_page = 1
    end_page = last_offset // query.page_size + 1
    # Within the reported total, accept pages with the same first record: the feed can contain real duplicates.
    feed = replace(query.feed, stops_at_repeats=False)
    while True:
        loads = LandedLoads.of(
            land_pages(start_page * query.page_size, end_page - start_page), feed
        )
        if (load := _validate_load_status(loads)).outcome != "open":
            break
        _check_pagination_progress(
            loads.pages.where(F.col("page_offset") >= (end_page - 2) * query.page_size),
            feed,
        )
        start_page, end_page = end_page, 2 * end_page

    if load.outcome != "empty_page" and not (
        load.records == load.total and load.records % query.page_size
    ):
        probe_summary = summarize_pages(
            land_pages(load.records, 1, f"{landing_dir}/past_the_end"), feed
        )
        if probe_summary.selectExpr(
            "max_by(IF(failure IS NULL, record_count, -1), page_id)"
        ).first()[0]:
            raise FeedError(
                f"The feed of {feed.name} does not confirm that it ends after {load.records} records."
            )
    return loads.records()


def _validate_load_status(loads: LandedLoads) -> Row:
    """Return a single load's ``outcome``, ``records`` and ``total``. Raise on failure or a record count mismatch."""
    load = loads.verdicts.selectExpr(
        "max(outcome) AS outcome",
        "max(IF(verdict = 'failed', concat(failure, ' at offset ', page_offset), NULL)) AS failure",
        "sum(IF(verdict = 'kept', record_count, 0)) AS records",
        "max(IF(verdict NOT IN ('superseded', 'unread'), total, NULL)) AS total",
    ).first()
    if load.outcome == "failed":
        raise FeedError(f"The load of {loads.feed.name} failed: {load.failure}.")
    if load.outcome != "open" and load.total is not None:
        if load.records < load.total or (
            loads.feed.guarded and load.records > load.total
        ):
            raise FeedError(
                f"The load of {loads.feed.name} ended after {load.records} of {load.total} records."
            )
    return load


def _check_pagination_progress(last_pages: DataFrame, feed: MonthlyFeed) -> None:
    """Raise if two offsets not covered by a reported total returned identical records, to avoid an infinite loop."""
    page_hashes = last_pages.selectExpr(
        "page_offset", "md5(get_json_object(body, '$.response.data')) AS content"
    ).dropna()
    if page_hashes.selectExpr(
        "count(DISTINCT content) < count(DISTINCT page_offset)"
    ).first()[0]:
        raise FeedError(
            f"The feed of {feed.name} sends the same page for different offsets."
        )


def fetch_weather(
    stations: DataFrame,
    client: Client,
    landing_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Land the pages for every station and half-year window, and return the readings."""
    materialized_stations, metrics = measure(stations)
    pages = land_weather(
        build_half_year_requests(materialized_stations, first_day, last_day),
        client,
        landing_dir,
    )
    return extract_weather_records(pages, materialized_stations, metrics["rows"])


def land_weather(
    requests: DataFrame,
    client: Client,
    landing_dir: str,
    page_size: int = WEATHER_PAGE_SIZE,
) -> DataFrame:
    """Land and return the pages for each request, starting from its ``page_offset`` if that column is present.

    A half-year window can span several pages, so a task paginates sequentially through a range of offsets.
    Unfinished windows continue in waves, each fetching more ranges in parallel, until a short page is returned.
    A request that exhausts its retries is landed with its status or error and does not fail the load.
    """
    spark = requests.sparkSession
    table = "weather_pages"
    load_id = uuid.uuid4().hex
    range_size = PAGES_PER_RANGE * page_size

    def fetch_page_range(window: dict, connection: int) -> Iterator[dict]:
        start_offset = window["page_offset"] + window["stretch"] * range_size
        for offset in range(start_offset, start_offset + range_size, page_size):
            page = {"load_id": load_id, "page_offset": offset, "page_size": page_size}
            request = _build_weather_request(
                client.access_key, window, offset, page_size
            )
            responses = list(client.responses(request, connection))
            yield from (
                {**window, **page, **response._asdict()} for response in responses
            )
            if _count_readings(responses[-1]) < page_size:
                return

    windows = (
        requests
        if "page_offset" in requests.columns
        else requests.withColumn("page_offset", F.expr("0L"))
    )
    max_offset = 0
    for wave in count():
        start_range = WAVE_GROWTH_FACTOR**wave // WAVE_GROWTH_FACTOR
        end_range = WAVE_GROWTH_FACTOR**wave
        ranges = windows.withColumn(
            "stretch", F.explode(F.sequence(F.lit(start_range), F.lit(end_range - 1)))
        )
        pages = _fetch_pages(
            ranges.repartition(client.connections, "station_id", "stretch"),
            fetch_page_range,
            table,
        )
        # Encode the wave number in the high bits, which monotonically_increasing_id leaves unused here.
        pages_with_ids = pages.withColumn(
            "page_id", F.monotonically_increasing_id() + (wave << 56)
        )
        observation = Observation()
        observed_pages = pages_with_ids.observe(
            observation, F.max("page_offset").alias("offset")
        )
        _write_pages(
            observed_pages, input_path(landing_dir, table), starts_load=not wave
        )
        landed_pages = read_input(spark, landing_dir, table)
        max_offset = max(max_offset, observation.get["offset"] or 0)
        last_wave_offset = end_range * range_size - page_size
        # If no page reached the wave's last offset, every window is finished and the pages need not be read back.
        if max_offset < last_wave_offset:
            return landed_pages
        windows, metrics = measure(
            _filter_windows_with_full_page(windows, landed_pages, last_wave_offset)
        )
        if not metrics["rows"]:
            return landed_pages


def _filter_windows_with_full_page(
    windows: DataFrame, landed_pages: DataFrame, relative_offset: int
) -> DataFrame:
    """Return the windows that have a full page at ``relative_offset`` from their starting offset."""
    full_pages = digest_weather_pages(
        landed_pages.where(F.col("page_offset") >= relative_offset)
    ).where("record_count >= page_size")
    start_offsets = full_pages.withColumn(
        "page_offset", F.col("page_offset") - relative_offset
    )
    return windows.join(
        start_offsets, ["station_id", "window_start", "page_offset"], "left_semi"
    )


def land_feeds(
    stations: DataFrame,
    energy_client: Client,
    weather_client: Client,
    landing_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> None:
    """Land all inputs of the daily refresh in a new directory: the pages of the three feeds, and the stations.

    Also raises ``FeedError`` if the refresh would mistake real duplicates for stalled pagination and drop pages.
    """
    spark = stations.sparkSession
    stations.write.parquet(input_path(landing_dir, "stations"))

    def land_monthly_feeds() -> None:
        """Land the monthly feeds sequentially, because they share one API and its rate limit."""
        for query in (PRICE_QUERY, GENERATION_QUERY):
            fetch_monthly_feed(
                spark,
                energy_client,
                replace(query, start=f"{first_day:%Y-%m}"),
                landing_dir,
            )
            if query.feed.stops_at_repeats:
                loads = LandedLoads.of(
                    read_input(spark, landing_dir, query.feed.pages_table), query.feed
                )
                if not loads.verdicts.where("verdict = 'repeated'").isEmpty():
                    raise FeedError(
                        f"Two pages of {query.feed.name} start alike, so a refresh would lose records."
                    )

    requests = build_half_year_requests(stations, first_day, last_day)
    run_concurrently(
        spark,
        land_monthly_feeds,
        lambda: land_weather(requests, weather_client, landing_dir),
    )


def _build_weather_request(
    access_key: str, window: dict, offset: int, page_size: int
) -> Request:
    date_range = {
        "startdate": window["window_start"].isoformat(),
        "enddate": window["window_end"].isoformat(),
    }
    dataset_params = {
        "datasetid": "GHCND",
        "datatypeid": list(DATATYPE_COLUMNS),
        "units": "standard",
    }
    parameters = {
        "stationid": window["station_id"],
        **date_range,
        **dataset_params,
        "offset": offset,
        "limit": page_size,
    }
    return Request(WEATHER_URL, parameters, {"token": access_key})


def _count_readings(response: Response) -> int:
    try:
        return (
            len(json.loads(response.body)["results"]) if response.status == 200 else 0
        )
    except (ValueError, KeyError, TypeError):
        return 0


def _write_pages(pages: DataFrame, path: str, starts_load: bool) -> None:
    """Write pages in small row groups: bodies compress so well that a default-sized one would expand to gigabytes."""
    writer = pages.write.option("parquet.block.row.count.limit", PAGES_PER_ROW_GROUP)
    writer.parquet(path, mode="errorifexists" if starts_load else "append")


def _fetch_pages(
    requests: DataFrame, fetch_fn: Callable[[dict, int], Iterator[dict]], table: str
) -> DataFrame:
    """Fetch each row's pages with ``fetch_fn``. Each partition is one connection and buffers one batch at a time."""
    schema = StructType.fromDDL(INPUT_SCHEMAS[table])
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection = TaskContext.get().partitionId()
        pages = (
            page
            for batch in batches
            for row in batch.to_pylist()
            for page in fetch_fn(row, connection)
        )
        for page_batch in batched(pages, PAGES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(page_batch), arrow_schema)

    return requests.mapInArrow(fetch_partition, schema)

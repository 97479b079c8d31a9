"""Decode landed weather responses. Failed requests are skipped and reported without failing the load.

All functions support both batch and streaming DataFrames of pages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.functions.parsing import evaluate_once
from gridpanel.operators.joins import broadcast_if_small
from gridpanel.operators.reshape import repartition_small_scan
from gridpanel.schemas import WEATHER_SOURCE
from gridpanel.sources.responses import (
    SKIPPED_RECORD,
    WEATHER_ENVELOPE,
    check_bodies,
    decode_bodies,
    decode_weather_bodies,
    explode_records,
)

REQUEST_KEY = ("load_id", "station_id", "window_start", "page_offset")

_SKIP_REASON_SQL = """CASE WHEN status IS NULL THEN 'no_response'
                       WHEN status != 200 THEN 'http_status'
                       WHEN NOT is_object THEN 'bad_body' END"""


def extract_weather_records(
    pages: DataFrame, stations: DataFrame, station_count: int | None = None
) -> DataFrame:
    """Extract records from the valid pages of the given stations, tagged with the requested station's state.

    Triggers a count of ``stations`` unless ``station_count`` is provided.
    """
    # Broadcast the stations to avoid shuffling and sorting the response bodies.
    station_lookup = broadcast_if_small(
        stations, stations.count() if station_count is None else station_count
    )
    matched_pages = repartition_small_scan(pages.where("status = 200"), "page_id").join(
        station_lookup, "station_id"
    )
    records = explode_records(decode_weather_bodies(matched_pages), "page_id", "state")
    return records.select(
        "page_id",
        "record_index",
        "state",
        "record.*",
        F.lit(WEATHER_SOURCE).alias("source"),
    )


def digest_weather_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's body with its skip ``reason`` (null for valid pages) and ``record_count``."""
    decoded_pages = decode_bodies(
        _nullify_failed_bodies(pages), WEATHER_ENVELOPE, SKIPPED_RECORD
    )
    summary_columns = evaluate_once(
        reason=F.expr(_SKIP_REASON_SQL),
        record_count=F.expr("coalesce(array_size(records), 0)"),
    )
    return decoded_pages.select(*pages.drop("body").columns, summary_columns)


def find_skipped_requests(pages: DataFrame) -> DataFrame:
    """Return the failed or malformed pages, with the skip ``reason`` and the client's error message."""
    checked_pages = check_bodies(_nullify_failed_bodies(pages)).select(
        "*", evaluate_once(reason=F.expr(_SKIP_REASON_SQL))
    )
    return checked_pages.where("reason IS NOT NULL").drop("is_object")


def _nullify_failed_bodies(pages: DataFrame) -> DataFrame:
    """Set ``body`` to null unless the status is 200, so that failed responses are not parsed."""
    return repartition_small_scan(
        pages.withColumn("body", F.expr("IF(status = 200, body, NULL)")), "page_id"
    )

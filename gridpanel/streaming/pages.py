"""Streaming jobs that process incoming API response pages."""

from pyspark.sql import DataFrame

from gridpanel.concurrency import run_concurrently
from gridpanel.functions.dates import batch_time
from gridpanel.operators.joins import unmatched
from gridpanel.schemas import MonthlyFeed
from gridpanel.sources.paging import (
    classify_pages,
    summarize_pages,
    summarize_load_status,
)
from gridpanel.sources.weather_pages import (
    find_skipped_requests,
    extract_weather_records,
)
from gridpanel.storage.keyed import KeyedTable, Touched
from gridpanel.storage.tables import Warehouse
from gridpanel.storage.workspace import materialize
from gridpanel.streaming.runner import (
    StreamJob,
    create_append_job,
    create_foreach_batch_job,
)

_LOAD_STATUS_SCHEMA = "load_id string, outcome string, pages_landed bigint, pages_kept bigint, records bigint"


def ingest_weather_stream(
    pages: DataFrame, stations: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Append readings from incoming weather pages to ``streamed_raw_weather`` and record skipped requests."""
    records = extract_weather_records(pages, stations).withColumn(
        "ingested_at", batch_time()
    )
    skipped_requests = find_skipped_requests(pages).withColumn(
        "ingested_at", batch_time()
    )
    skipped_requests_job = create_append_job(
        skipped_requests, warehouse, "streamed_skipped_weather_requests"
    )
    return create_append_job(records, warehouse, "streamed_raw_weather").beside(
        skipped_requests_job
    )


def track_loads(pages: DataFrame, feed: MonthlyFeed, warehouse: Warehouse) -> StreamJob:
    """Maintain the status of each load as its pages arrive, possibly out of order.

    A late page or a retry can change a load's outcome, so a small summary of every page is stored, and the
    loads affected by a micro-batch are reclassified from their summaries. Each response body is parsed only once.
    """
    summaries = KeyedTable(
        warehouse, f"{feed.measure}_page_digests", ["load_id", "page_id"]
    )
    status = KeyedTable(warehouse, f"{feed.measure}_load_status", ["load_id"])
    status.create(_LOAD_STATUS_SCHEMA)

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        incoming = Touched.of(summarize_pages(batch_df, feed), summaries.key)
        summaries.create(incoming.rows.schema)
        # A batch replayed after a crash may have already stored its summaries, so exclude them.
        existing_df = unmatched(
            summaries.read(incoming.widened(["load_id"])), incoming.rows, summaries.key
        )
        status_df = summarize_load_status(
            classify_pages(materialize(existing_df.unionByName(incoming.rows)), feed)
        )
        run_concurrently(
            warehouse.spark,
            lambda: summaries.change(incoming.rows),
            lambda: status.change(status_df),
        )

    return create_foreach_batch_job(
        pages, warehouse, status.name, process_batch, status.read
    )

"""Audits of landed API responses and update arrival delays."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.parsing import PERIOD_PATTERN
from gridpanel.operators.joins import attach, union_all
from gridpanel.operators.ordered import OrderedRows
from gridpanel.operators.reshape import repartition_small_scan
from gridpanel.schemas import (
    GENERATION,
    MONTHLY_FEEDS,
    PRICES,
    UPDATE_TABLES,
    MonthlyFeed,
)
from gridpanel.sources.inputs import read_input
from gridpanel.sources.paging import classify_pages, summarize_pages
from gridpanel.sources.responses import (
    MONTHLY_ENVELOPE,
    TEXT_RECORD,
    decode_bodies,
    explode_records,
)
from gridpanel.sources.stations import FIRST_DAY, LAST_DAY, weather_request_plan
from gridpanel.sources.weather_pages import REQUEST_KEY, digest_weather_pages
from gridpanel.storage.workspace import materialize

LATE_AFTER_SECONDS = 86_400


def page_verdicts(pages: DataFrame, feed: MonthlyFeed) -> DataFrame:
    """Classify each landed page by whether its records were used and, if not, why."""
    return classify_pages(materialize(summarize_pages(pages, feed)), feed).selectExpr(
        "page_id",
        "load_id",
        "page_offset",
        "verdict",
        "record_count AS records",
        "outcome = 'failed' AS load_failed",
    )


def audit_loads(pages: DataFrame, feed: MonthlyFeed) -> DataFrame:
    """Return each load's record count, period range and shortfall against the reported total."""
    valid_periods = (
        f"filter(records.period, period -> period RLIKE r'{PERIOD_PATTERN}')"
    )
    page_summaries = summarize_pages(
        pages,
        feed,
        F.expr(f"array_min({valid_periods}) AS first_period"),
        F.expr(f"array_max({valid_periods}) AS last_period"),
        record_type="struct<period string>",
    )
    is_accepted = "outcome != 'failed' AND verdict = 'kept'"
    was_read = "outcome != 'failed' AND verdict NOT IN ('superseded', 'unread')"
    return (
        classify_pages(materialize(page_summaries), feed)
        .groupBy("load_id")
        .agg(
            F.expr("count(*) AS pages_landed"),
            F.expr("bool_or(outcome = 'failed') AS failed"),
            F.expr(f"sum(IF({is_accepted}, record_count, 0)) AS records"),
            F.expr(
                f"min(first_period) FILTER (WHERE {is_accepted}) AS earliest_period"
            ),
            F.expr(f"max(last_period) FILTER (WHERE {is_accepted}) AS latest_period"),
            F.expr(f"max(total) FILTER (WHERE {was_read}) AS reported_total"),
        )
        .withColumn("shortfall", F.expr("try_subtract(reported_total, records)"))
    )


def find_failed_requests(pages: DataFrame) -> DataFrame:
    """Return skipped weather pages, flagged as ``recovered`` if another attempt at the same request succeeded."""
    page_summaries = materialize(
        digest_weather_pages(pages).select("page_id", *REQUEST_KEY, "status", "reason")
    )
    succeeded = (
        page_summaries.where("reason IS NULL")
        .select(*REQUEST_KEY, F.lit(True).alias("answered"))
        .distinct()
    )
    failed = attach(page_summaries.where("reason IS NOT NULL"), succeeded, REQUEST_KEY)
    return failed.selectExpr(
        *page_summaries.columns, "answered IS NOT NULL AS recovered"
    )


def summarize_request_outcomes(pages: DataFrame) -> DataFrame:
    """Count pages per weather request. A full page counts as truncated if the next page never landed successfully."""
    requests = materialize(
        digest_weather_pages(pages)
        .groupBy(*REQUEST_KEY, "page_size")
        .agg(
            F.expr("count(*) AS pages"),
            F.expr("count(reason) AS failed_pages"),
            F.expr("sum(record_count) AS records"),
            F.expr(
                "count_if(reason IS NULL AND record_count >= page_size) AS full_pages"
            ),
        )
    )
    next_page_key = ("load_id", "station_id", "window_start", "next_offset")
    succeeded = (
        requests.where("failed_pages < pages")
        .withColumnRenamed("page_offset", "next_offset")
        .select(*next_page_key, F.lit(True).alias("continued"))
        .distinct()
    )
    joined = attach(
        requests.withColumn("next_offset", F.try_add("page_offset", "page_size")),
        succeeded,
        next_page_key,
    )
    return joined.withColumn(
        "truncated_pages", F.expr("IF(continued, 0, full_pages)")
    ).drop("continued")


def audit_weather_loads(pages: DataFrame, stations: DataFrame) -> DataFrame:
    """Count pages, failures, records and truncations per state and half-year. Unknown stations get a null state."""
    totals = [
        F.sum(name).alias(name)
        for name in ("pages", "failed_pages", "records", "truncated_pages")
    ]
    per_station = (
        summarize_request_outcomes(pages)
        .groupBy("station_id", "window_start")
        .agg(*totals)
    )
    return (
        per_station.join(stations, "station_id", "left")
        .groupBy("state", "window_start")
        .agg(*totals)
    )


def find_outstanding_requests(pages: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the pages of a half-year request plan that are still missing after all loads, each with a ``reason``.

    Days not covered by any landed request, such as new days in the current half-year, are ``never_requested``.
    Within a landed request, a page is ``failed`` if no attempt succeeded, and ``truncated`` if it is missing after
    a full page. These pages keep their original date window because their offsets depend on it. They are excluded
    if complete requests have since covered those days.
    """
    window_key = ("station_id", "window_start", "window_end")
    page_statuses = digest_weather_pages(pages).selectExpr(
        *window_key,
        """inline(array(
            struct(0L AS page_offset, 'never_requested' AS reason),
            struct(page_offset, IF(reason IS NULL, 'answered', 'failed') AS reason),
            struct(IF(record_count >= page_size, try_add(page_offset, page_size), NULL) AS page_offset,
                   'truncated' AS reason)))""",
    )
    precedence = F.expr(
        "array_position(array('answered', 'failed', 'never_requested', 'truncated'), reason)"
    )
    half_year = F.expr(
        "year(window_start) * 2 + int(month(window_start) > 6) AS half_year"
    )
    landed = (
        page_statuses.where("page_offset IS NOT NULL")
        .groupBy(*window_key, "page_offset")
        .agg(F.min_by("reason", precedence).alias("reason"))
        .groupBy(*window_key)
        .agg(
            F.expr(
                "collect_list(struct(page_offset, reason)) FILTER (WHERE reason != 'answered') AS lacking"
            )
        )
        .groupBy("station_id", half_year)
        .agg(
            F.expr(
                "collect_list(struct(window_start AS first, window_end AS last, lacking)) AS requests"
            )
        )
    )
    covers_day = "day BETWEEN request.first AND request.last"
    coverage = (
        plan.select("*", half_year)
        .join(landed, ["station_id", "half_year"], "left")
        .selectExpr(
            "station_id",
            "state",
            "coalesce(requests, array()) AS sent",
            f"""filter(sequence(window_start, window_end),
                   day -> NOT exists(sent, request -> size(request.lacking) = 0 AND {covers_day})) AS open""",
            f"filter(open, day -> NOT exists(sent, request -> {covers_day})) AS unasked",
        )
    )
    return coverage.selectExpr(
        "station_id",
        "state",
        f"""inline(concat(
            zip_with(
                filter(unasked, (day, place) -> NOT get(unasked, place - 1) <=> day - 1),
                filter(unasked, (day, place) -> NOT get(unasked, place + 1) <=> day + 1),
                (first, last) -> struct(first AS window_start, last AS window_end,
                                        0L AS page_offset, 'never_requested' AS reason)),
            flatten(transform(
                filter(sent, request -> exists(open, day -> {covers_day})),
                request -> transform(request.lacking, page -> struct(
                    request.first AS window_start, request.last AS window_end,
                    page.page_offset AS page_offset, page.reason AS reason))))))""",
    )


def profile_field_usage(pages: DataFrame, feed: MonthlyFeed) -> DataFrame:
    """Profile each field in a feed's records: whether it is declared, its frequency and when it was first seen."""
    decoded = decode_bodies(
        repartition_small_scan(pages, "page_id"), MONTHLY_ENVELOPE, TEXT_RECORD
    )
    records = explode_records(decoded, "load_id", "fetched_at")
    # A load has few distinct field lists, so aggregate by list before exploding.
    schema_counts = records.groupBy("load_id", F.map_keys("record").alias("names")).agg(
        F.count("*").alias("records"), F.min("fetched_at").alias("fetched_at")
    )
    # Add a null field name as a sentinel so the same pass also yields the total record count.
    fields = (
        schema_counts.withColumn(
            "field",
            F.expr(
                "explode(concat(coalesce(array_distinct(names), array()), array(NULL)))"
            ),
        )
        .groupBy(F.lit(feed.name).alias("feed"), "field")
        .agg(
            F.sum("records").alias("records_with"),
            F.count_distinct("load_id").alias("loads"),
            F.min("fetched_at").alias("first_seen"),
        )
    )
    return fields.withColumn("declared", F.col("field").isin(*feed.record_fields))


def compute_arrival_delays(
    arrivals: DataFrame, late_after: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Compute redeliveries and delays per feed and day from ``feed``, ``update_id`` and ``ingested_at``.

    An update's delay is how far its ``ingested_at`` lags the maximum among the updates that arrived before it.
    """
    updates = arrivals.groupBy("feed", "update_id").agg(
        F.count("*").alias("deliveries"), F.max("ingested_at").alias("ingested_at")
    )
    ordered = OrderedRows.of(updates, ["feed"], "update_id").running(
        before={"newest": ("max", "ingested_at")}
    )
    return (
        ordered.rows.withColumn(
            "delay",
            F.expr("cast(greatest(newest, ingested_at) - ingested_at AS bigint)"),
        )
        .groupBy("feed", F.col("ingested_at").cast("date").alias("run_date"))
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("updates"),
            F.count_if(F.col("delay") > late_after).alias("late_updates"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def generation_page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed generation page to trace why its records did or did not reach the raw table."""
    return page_verdicts(read_input(spark, data_dir, "generation_pages"), GENERATION)


def price_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each price load's record count with the total reported by the feed."""
    return audit_loads(read_input(spark, data_dir, "price_pages"), PRICES)


def generation_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each generation load's record count with the total reported by the feed."""
    return audit_loads(read_input(spark, data_dir, "generation_pages"), GENERATION)


def failed_weather_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed weather pages with the failure reason and whether another attempt succeeded."""
    return find_failed_requests(read_input(spark, data_dir, "weather_pages"))


def weather_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages, failures, readings and cases of incomplete pagination per state and half-year."""
    return audit_weather_loads(
        read_input(spark, data_dir, "weather_pages"),
        read_input(spark, data_dir, "stations"),
    )


def weather_refetch_plan(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """List the weather requests needed to backfill missing responses without a full reload."""
    plan = weather_request_plan(spark, data_dir, first_day, last_day)
    return find_outstanding_requests(read_input(spark, data_dir, "weather_pages"), plan)


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report field usage in the monthly feeds to detect schema drift early."""
    usage = materialize(
        union_all(
            profile_field_usage(read_input(spark, data_dir, feed.pages_table), feed)
            for feed in MONTHLY_FEEDS
        )
    )
    feed_totals = usage.where("field IS NULL").selectExpr(
        "feed", "records_with AS records"
    )
    return (
        usage.where("field IS NOT NULL")
        .join(F.broadcast(feed_totals), "feed")
        .selectExpr(
            "feed",
            "field",
            "declared",
            "records_with",
            "records - records_with AS records_without",
            "loads",
            "first_seen",
        )
    )


def update_lateness(
    spark: SparkSession, data_dir: str, late_after: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Report delays and redeliveries per feed and day, showing how long to wait for late-arriving data."""
    arrivals = union_all(
        read_input(spark, data_dir, table).select(
            F.lit(feed).alias("feed"), "update_id", "ingested_at"
        )
        for feed, table in UPDATE_TABLES.items()
    )
    return compute_arrival_delays(arrivals, late_after)

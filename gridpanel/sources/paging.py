"""Classify the landed pages of an offset-paginated load and decode the valid ones.

A sequential client stops at the first page that ends or fails the load. Here pages land in parallel and in any
order, so the stop conditions are evaluated afterwards: each page is reduced to a small summary, and a load
ends at the lowest offset that meets a stop condition. This never shuffles the response bodies.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.operators.joins import attach, broadcast_if_small
from gridpanel.operators.ordered import OrderedRows
from gridpanel.operators.reshape import latest_per_key, repartition_small_scan
from gridpanel.schemas import MonthlyFeed
from gridpanel.sources.responses import (
    MONTHLY_ENVELOPE,
    SKIPPED_RECORD,
    TEXT_RECORD,
    decode_bodies,
    explode_records,
    quote_bare_numbers,
)
from gridpanel.storage.workspace import materialize, measure


def summarize_pages(
    pages: DataFrame,
    feed: MonthlyFeed,
    *extra_columns: Column,
    record_type: str = SKIPPED_RECORD,
) -> DataFrame:
    """Return one summary row per page, with its record count, reported total and failure reason, if any.

    ``extra_columns`` are computed from ``records``, an array of ``record_type``.
    """
    failure_conditions = {
        "no_response": "NOT has_body" + (" OR status IS NULL" if feed.guarded else ""),
        "http_status": "status >= 400" if feed.guarded else "false",
        "invalid_json": "NOT is_object",
        "no_record_array": "records IS NULL",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{cause}'"
        for cause, condition in failure_conditions.items()
    )
    annotated_pages = repartition_small_scan(pages, "page_id").withColumns(
        {
            "has_body": F.col("body").isNotNull(),
            "first_record": (
                _first_record_fingerprint()
                if feed.stops_at_repeats
                else F.lit(None).cast("string")
            ),
        }
    )
    return decode_bodies(annotated_pages, MONTHLY_ENVELOPE, record_type).select(
        "page_id",
        "load_id",
        "page_offset",
        "page_size",
        "total",
        "first_record",
        F.expr("cast(array_size(records) AS bigint) AS record_count"),
        F.expr(f"CASE {when_clauses} END AS failure"),
        *extra_columns,
    )


def _first_record_fingerprint() -> Column:
    """Hash all fields of the page's first record, ignoring field order."""
    fields = F.from_json(F.get_json_object("body", "$.response.data[0]"), TEXT_RECORD)
    return F.sha2(F.to_json(F.sort_array(F.map_entries(fields))), 256)


def classify_pages(summaries: DataFrame, feed: MonthlyFeed) -> DataFrame:
    """Add each page's ``verdict`` and its load's ``outcome`` to stored or materialized page summaries.

    A verdict is ``superseded`` (the offset landed again later), ``unread`` (past the load's end), ``failed``,
    ``empty``, ``repeated`` or ``kept``. An outcome is ``failed``, ``empty_page``, ``repeated_page``,
    ``total_reached``, ``short_page`` or, if no page has ended the load yet, ``open``.
    """
    latest_pages = latest_per_key(
        summaries.select(
            "load_id",
            "page_offset",
            "page_id",
            "page_size",
            "total",
            "first_record",
            "record_count",
            "failure",
        ),
        key=("load_id", "page_offset"),
        order=("page_id",),
    )
    if feed.guarded:
        ordered_pages = OrderedRows.of(latest_pages, ["load_id"], "page_offset")
        latest_pages = ordered_pages.rows
        load_ends = _find_load_ends(_add_guard_flags(ordered_pages))
    else:
        load_ends = _find_load_ends(
            latest_pages.withColumns(
                {"repeated": F.lit(False), "total_reached": F.lit(False)}
            )
        )
    flagged_pages = summaries.join(
        latest_pages.select("page_id", F.lit(True).alias("is_current")),
        "page_id",
        "left",
    )
    return attach(flagged_pages, load_ends, ["load_id"]).selectExpr(
        *summaries.columns,
        """CASE WHEN is_current IS NULL THEN 'superseded'
                WHEN ending IS NULL OR page_offset < ending.page_offset THEN 'kept'
                WHEN page_offset > ending.page_offset THEN 'unread'
                WHEN ending.reason = 'failed' THEN 'failed'
                WHEN ending.reason = 'empty_page' THEN 'empty'
                WHEN ending.reason = 'repeated_page' THEN 'repeated'
                ELSE 'kept' END AS verdict""",
        "coalesce(ending.reason, 'open') AS outcome",
    )


def _add_guard_flags(pages: OrderedRows) -> DataFrame:
    """Flag pages that repeat an earlier page's first record, and pages where the running count reaches the total."""
    first_offsets = (
        pages.rows.where("first_record IS NOT NULL")
        .groupBy("load_id", "first_record")
        .agg(F.min("page_offset").alias("first_offset"))
    )
    running_counts = pages.running(
        before={"records_before": ("sum", "record_count")}
    ).rows
    return attach(
        running_counts, first_offsets, ["load_id", "first_record"]
    ).selectExpr(
        "*",
        "page_offset > first_offset AS repeated",
        "records_before + record_count >= total AS total_reached",
    )


def _find_load_ends(pages: DataFrame) -> DataFrame:
    stop_reasons = pages.selectExpr(
        "load_id",
        "page_offset",
        """CASE WHEN failure IS NOT NULL THEN 'failed'
                WHEN record_count = 0 THEN 'empty_page'
                WHEN repeated THEN 'repeated_page'
                WHEN total_reached THEN 'total_reached'
                WHEN record_count < page_size THEN 'short_page' END AS reason""",
    )
    terminal_pages = stop_reasons.where("reason IS NOT NULL")
    return terminal_pages.groupBy("load_id").agg(
        F.expr("min(struct(page_offset, reason)) AS ending")
    )


def summarize_load_status(verdicts: DataFrame) -> DataFrame:
    """Return one row per load, with its outcome, page counts and record count."""
    return verdicts.groupBy("load_id", "outcome").agg(
        F.expr("count(*) AS pages_landed"),
        F.expr("count_if(verdict = 'kept') AS pages_kept"),
        F.expr("sum(IF(verdict = 'kept', record_count, 0)) AS records"),
    )


def decode_records(pages: DataFrame, feed: MonthlyFeed) -> DataFrame:
    """Return one row per record, with declared fields as strings and all other fields in the ``extra`` map."""
    quoted_pages = pages.withColumn("body", quote_bare_numbers("body"))
    records = explode_records(
        decode_bodies(quoted_pages, MONTHLY_ENVELOPE, TEXT_RECORD),
        "load_id",
        "page_offset",
    )
    declared_fields = ", ".join(f"'{field}'" for field in feed.record_fields)
    return records.selectExpr(
        "load_id",
        "page_offset",
        "record_index",
        *(
            f"record['{field}'] AS {column}"
            for field, column in zip(feed.record_fields, feed.raw_columns)
        ),
        f"map_filter(record, (field, text) -> field NOT IN ({declared_fields})) AS extra",
    )


@dataclass(frozen=True)
class LandedLoads:
    """Landed pages together with their materialized verdicts."""

    feed: MonthlyFeed
    pages: DataFrame
    verdicts: DataFrame
    unused_count: int

    _UNUSED = "verdict != 'kept' OR outcome = 'failed'"

    @classmethod
    def of(cls, pages: DataFrame, feed: MonthlyFeed) -> "LandedLoads":
        classified = classify_pages(materialize(summarize_pages(pages, feed)), feed)
        verdicts, metrics = measure(
            classified, unused=F.expr(f"count_if({cls._UNUSED})")
        )
        return cls(feed, pages, verdicts, metrics["unused"])

    def records(self) -> DataFrame:
        """Return the records from all ``kept`` pages, excluding failed loads."""
        unused_ids = self.verdicts.where(self._UNUSED).select("page_id")
        pages = repartition_small_scan(self.pages, "page_id")
        valid_pages = pages.join(
            broadcast_if_small(unused_ids, self.unused_count), "page_id", "left_anti"
        )
        return decode_records(valid_pages, self.feed)

    def failures(self) -> DataFrame:
        """Return one row per failed load, with the failing page and the cause."""
        failed_pages = self.verdicts.where("verdict = 'failed'")
        return failed_pages.selectExpr(
            "load_id", "page_id", "page_offset", "failure AS cause"
        )

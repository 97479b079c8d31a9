"""Decode JSON response bodies into record arrays, using strict parsing that runs entirely in the JVM."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.schemas import WEATHER_FIELDS

WEATHER_RECORD = f"struct<{WEATHER_FIELDS}>"
TEXT_RECORD = "map<string,string>"
# For counting records: the parser validates their syntax without materializing any fields.
SKIPPED_RECORD = "struct<>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_problem",
}

# _BARE_NUMBER_PATTERN matches from the previous match to the next unquoted numeric field value, skipping strings.
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_BARE_NUMBER_PATTERN = (
    rf'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+-?\d))*+:\s*+)({_NUMBER_PATTERN})'
)
_NUMERIC_WEATHER_TEXT_PATTERN = (
    rf'("(?:date|datatype|station|attributes)"\s*+:\s*+)({_NUMBER_PATTERN})'
)

# Randomized so that it cannot collide with a field in a response body.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Envelope:
    """A response's schema template, with the paths to its records and optional reported total."""

    layout: str
    records_path: str
    total_path: str | None = None


MONTHLY_ENVELOPE = Envelope(
    "response struct<total string, data array<{record}>>",
    "response.data",
    "response.total",
)
WEATHER_ENVELOPE = Envelope("results array<{record}>", "results")


def decode_bodies(pages: DataFrame, envelope: Envelope, record_type: str) -> DataFrame:
    """Replace ``body`` with the columns parsed from it.

    ``is_object`` indicates whether the whole body is a single valid JSON object. ``records`` is its record array,
    or null if missing, and ``total`` is its reported total as an integer. A record or field that does not match
    its declared type becomes null without affecting the others; only pages with parse errors are parsed again.
    """
    parsed = pages.withColumn(
        "_typed", _parse_with_sentinel(envelope.layout.format(record=record_type))
    )
    needs_fallback = ~_is_valid_parse("_typed")
    reparsed = parsed.withColumns(
        {
            "_outline": F.when(needs_fallback, _parse_with_sentinel()),
            "_loose": F.when(
                needs_fallback,
                _parse_with_sentinel(envelope.layout.format(record="string")),
            ),
        }
    )

    def apply_fallback(typed_value: Column, fallback_value: Column) -> Column:
        return F.when(~needs_fallback, typed_value).when(
            _is_valid_parse("_outline"), fallback_value
        )

    fallback_records = F.transform(
        _get_body_field("_loose", envelope.records_path),
        lambda text: F.from_json(text, record_type, _STRICT_JSON_OPTIONS),
    )
    decoded_columns = {
        "is_object": ~needs_fallback | _is_valid_parse("_outline"),
        "records": apply_fallback(
            _get_body_field("_typed", envelope.records_path), fallback_records
        ),
    }
    if path := envelope.total_path:
        decoded_columns["total"] = apply_fallback(
            _get_body_field("_typed", path), _get_body_field("_loose", path)
        ).try_cast("bigint")
    return reparsed.withColumns(decoded_columns).drop(
        "body", "_typed", "_outline", "_loose"
    )


def check_bodies(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with only the ``is_object`` flag, which is much faster than a full decode."""
    parsed = pages.withColumn("_outline", _parse_with_sentinel())
    return parsed.withColumn("is_object", _is_valid_parse("_outline")).drop(
        "body", "_outline"
    )


def explode_records(decoded_pages: DataFrame, *page_columns: str) -> DataFrame:
    """Explode ``records`` into one row per ``record``, with its position in the page as ``record_index``."""
    # With plain posexplode, Spark infers a filter on the array size and parses the body again to evaluate it.
    exploded = decoded_pages.select(
        *page_columns, F.posexplode_outer("records").alias("record_index", "record")
    )
    return exploded.where("record_index IS NOT NULL")


def quote_bare_numbers(column: str) -> Column:
    """Quote the numeric field values in a JSON column; Spark would otherwise turn ``9.10`` into ``9.1``."""
    has_bare_number = F.col(column).rlike(r":\s*+-?\d")
    return F.when(
        has_bare_number, F.regexp_replace(column, _BARE_NUMBER_PATTERN, '$1"$2"')
    ).otherwise(F.col(column))


def decode_weather_bodies(pages: DataFrame) -> DataFrame:
    """Apply ``decode_bodies`` to weather pages, preserving string fields verbatim even when sent as numbers."""
    quoted_pages = pages.withColumn(
        "body", F.regexp_replace("body", _NUMERIC_WEATHER_TEXT_PATTERN, '$1"$2"')
    )
    return decode_bodies(quoted_pages, WEATHER_ENVELOPE, WEATHER_RECORD)


def _parse_with_sentinel(*fields: str) -> Column:
    """Parse the body and a trailing sentinel as a two-element array.

    ``from_json`` ignores trailing content. The sentinel comes second only if the body is exactly one JSON value.
    """
    wrapped_body = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        "body",
        F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    element_ddl = ", ".join([*fields, f"{_SENTINEL_FIELD} boolean"])
    return F.from_json(
        wrapped_body,
        f"{_SENTINEL_FIELD} array<struct<{element_ddl}>>, _problem string",
        _STRICT_JSON_OPTIONS,
    )


def _get_body_field(parsed_column: str, path: str) -> Column:
    return F.expr(f"get({parsed_column}.{_SENTINEL_FIELD}, 0).{path}")


def _is_valid_parse(parsed_column: str) -> Column:
    body, sentinel = (
        f"get({parsed_column}.{_SENTINEL_FIELD}, {index})" for index in (0, 1)
    )
    return F.expr(
        f"{sentinel}.{_SENTINEL_FIELD} <=> true AND {parsed_column}._problem IS NULL AND {body} IS NOT NULL"
    )

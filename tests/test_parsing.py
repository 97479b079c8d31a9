"""Test feed parsing against Python's Decimal and date types. The malformed inputs are synthetic."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException

from gridpanel.audits.records import MalformedRecordsError, malformed_records
from gridpanel.functions.parsing import parse_day, parse_decimal, parse_period
from gridpanel.plans.clean import clean_records
from gridpanel.plans.weather import parse_reading_dates
from gridpanel.schemas import PRICES
from tests.comparison import collect_sorted_rows
from tests.rows import to_dataframe, price, make_reading


def generate_mutations(*seeds: str) -> list[str]:
    """Return the seed strings plus thousands of variants with up to three random character edits."""
    rng, texts = random.Random(1), set(seeds)
    for _ in range(12_000):
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, min(len(text), 11))
            text = (
                text[:pos]
                + rng.choice(["", *"0129-+.eT \t\n\x7f٣"])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.add(text)
    return sorted(texts)


def reference_parse_date(text: str) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def reference_parse_decimal(text: str) -> Decimal | None:
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII):
        return None
    in_range = Decimal(text).copy_abs() < Decimal("99999999.995")
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) if in_range else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_match_reference_regardless_of_ansi_mode(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    texts = generate_mutations(
        "2024-02-29T00:00:00",
        "2023-11-01",
        "2023-10",
        "0001-01",
        "-9.105",
        "99999999.995",
        "1e-99999",
    )
    parsed = spark.createDataFrame([(text,) for text in texts], "text string").select(
        "text",
        parse_day("text"),
        parse_period("text"),
        parse_decimal("text", "decimal(10,2)"),
    )
    for text, *values in parsed.collect():
        assert values == [
            reference_parse_date(text[:10]),
            reference_parse_date(f"{text}-01"),
            reference_parse_decimal(text),
        ], repr(text)


@pytest.mark.parametrize(
    "row", [price("TX", "2023-01", "n/a"), price("TX", "2023-13", "1")]
)
def test_strict_cleaning_reports_unparseable_value(spark, row):
    with pytest.raises(
        PySparkException, match="Cannot read (price 'n/a'|period '2023-13')"
    ):
        clean_records(
            to_dataframe(spark, "raw_prices", [row]), PRICES, strict=True
        ).collect()


def test_strict_cleaning_allows_nulls(spark):
    prices = to_dataframe(
        spark, "raw_prices", [price("TX", None, "1"), price("TX", "2023-01", None)]
    )
    readings = to_dataframe(spark, "raw_weather", [make_reading("TX", None, "TMAX", 1)])
    assert collect_sorted_rows(
        clean_records(prices, PRICES, strict=True), "price", "year"
    ) == [("1.00", None)]
    assert collect_sorted_rows(parse_reading_dates(readings, strict=True), "date") == [
        (None,)
    ]


def test_strict_audit_fails_after_quarantining_rows(spark, inputs, warehouse):
    data_dir = inputs(
        raw_prices=[price("TX", "2023/01", "n/a"), price("TX", "2023-01", "1")]
    )
    with pytest.raises(MalformedRecordsError):
        malformed_records(spark, data_dir, warehouse.root, strict=True)
    assert collect_sorted_rows(
        warehouse.read("malformed_rows"), "field", "raw_text", "stateid"
    ) == [
        ("period", "2023/01", "TX"),
        ("price", "n/a", "TX"),
    ]

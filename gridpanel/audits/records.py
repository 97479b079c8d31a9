"""Record-level audits for unparseable values and duplicate keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.parsing import parse_day, parse_decimal, parse_period
from gridpanel.operators.joins import union_all
from gridpanel.operators.keys import repeated_keys
from gridpanel.plans.clean import read_clean
from gridpanel.schemas import MONTHLY_FEEDS, MonthlyFeed
from gridpanel.sources.inputs import read_input
from gridpanel.storage.tables import Warehouse


class MalformedRecordsError(ValueError):
    """Raised in strict mode when raw values cannot be parsed."""


def malformed_rows(
    raw_prices: DataFrame, raw_generation: DataFrame, raw_weather: DataFrame
) -> DataFrame:
    """Return the full raw row for each unparseable number or date, with its feed, field, raw text and cause."""
    monthly_errors = [
        _find_unparseable_values(
            raw_df,
            feed.name,
            {
                feed.measure: (
                    parse_decimal(feed.measure, feed.measure_type),
                    f"no number of {feed.measure_type}",
                ),
                "period": (parse_period("period"), "no month as yyyy-MM"),
            },
        )
        for feed, raw_df in zip(MONTHLY_FEEDS, (raw_prices, raw_generation))
    ]
    weather_errors = _find_unparseable_values(
        raw_weather, "weather", {"date": (parse_day("date"), "no day as yyyy-MM-dd")}
    )
    return union_all([*monthly_errors, weather_errors])


def _find_unparseable_values(
    raw_df: DataFrame, feed: str, checks: dict[str, tuple[Column, str]]
) -> DataFrame:
    error_exprs = [
        F.when(
            F.col(field).isNotNull() & parsed.isNull(),
            F.struct(
                F.lit(field).alias("field"),
                F.col(field).alias("raw_text"),
                F.lit(cause).alias("cause"),
            ),
        )
        for field, (parsed, cause) in checks.items()
    ]
    malformed_df = raw_df.withColumn("finding", F.explode(F.array(*error_exprs))).where(
        "finding IS NOT NULL"
    )
    return malformed_df.select(F.lit(feed).alias("feed"), "finding.*", *raw_df.columns)


def find_duplicate_keys(clean_df: DataFrame, feed: MonthlyFeed) -> DataFrame:
    """Return a feed's duplicate keys with their summed value (as in the summary) and latest value (as in the panel)."""
    measure = feed.measure
    return repeated_keys(
        clean_df,
        feed.key,
        F.expr(f"min({measure}) < max({measure}) AS conflicting"),
        F.expr(f"cast(sum({measure}) AS decimal(25,3)) AS summed_value"),
        F.expr(
            f"cast(max_by({measure}, struct(ingested_at, {measure})) AS decimal(15,3)) AS latest_value"
        ),
    )


def malformed_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine rows with unparseable numbers or dates in ``malformed_rows`` and count each malformed value.

    With ``strict``, any malformed value raises an error. The quarantine table is written first so it can be inspected.
    """
    raw_dfs = (
        read_input(spark, data_dir, table)
        for table in ("raw_prices", "raw_generation", "raw_weather")
    )
    quarantine = Warehouse(spark, output_dir).table("malformed_rows")
    malformed_count = quarantine.replace(malformed_rows(*raw_dfs).hint("rebalance"))
    if strict and malformed_count:
        raise MalformedRecordsError(
            f"{malformed_count} raw values cannot be read; see {quarantine.path}."
        )
    return (
        quarantine.read()
        .groupBy("feed", "field", "raw_text")
        .agg(F.count("*").alias("occurrences"))
    )


def feed_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate price and generation keys and how much they inflate the summary."""
    duplicates = union_all(
        find_duplicate_keys(read_clean(spark, data_dir, feed), feed).withColumn(
            "feed", F.lit(feed.name)
        )
        for feed in MONTHLY_FEEDS
    )
    key_columns = ("feed", "state", "period", "sectorid", "fueltypeid")
    return duplicates.select(
        *key_columns, "row_count", "conflicting", "summed_value", "latest_value"
    )

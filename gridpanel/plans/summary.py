"""Join prices, weather and generation by state and month.

This module builds two tables. The *summary* does not deduplicate the feeds: a duplicate overall price duplicates
the row, and duplicate sector prices or fuel amounts are summed. The *panel* keeps the latest version of each
record, so it has exactly one row per state and month. Both include only months with an overall price.
"""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.dates import with_month_number
from gridpanel.operators.keys import require_unique
from gridpanel.operators.reshape import pivot_columns
from gridpanel.plans.clean import read_clean, add_transformed_at
from gridpanel.plans.weather import monthly_weather, read_daily, read_daily_temperatures
from gridpanel.schemas import (
    FUEL_COLUMNS,
    GENERATION,
    GENERATION_MEASURES,
    MEASURES,
    MONTH_KEY,
    OVERALL_GENERATION_SECTOR,
    OVERALL_PRICE_SECTOR,
    PRICES,
    SECTOR_COLUMNS,
    SUMMARY_DESCRIPTIONS,
    TEMPERATURE_MEASURES,
    WEATHER_MEASURES,
)
from gridpanel.sources.stored import (
    MERGED_PANEL_TABLE,
    PANEL_TABLE,
    SUMMARY_TABLE,
    read_latest_stored,
)
from gridpanel.storage.tables import Warehouse

HAS_MONTH_KEY = "state IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL"

_NUMBERED_MONTH_KEY = [*MONTH_KEY, "month_number"]

# SQL templates that aggregate the records of each state, month and code to a single value.
_SUM_AGG = "sum({0})"
_LATEST_AGG = "max_by({0}, struct(ingested_at, {0}))"
_SINGLE_VALUE_AGG = "max({0})"


def filter_overall_prices(prices: DataFrame) -> DataFrame:
    """Return the all-sector prices, each of which produces one summary row."""
    return prices.where(F.col("sectorid") == OVERALL_PRICE_SECTOR).select(
        *MONTH_KEY, "price", "price_units"
    )


def is_summary_fuel() -> Column:
    """Return a predicate that matches all-sector generation records for the six summary fuels."""
    return (F.col("sectorid") == OVERALL_GENERATION_SECTOR) & F.col("fueltypeid").isin(
        *FUEL_COLUMNS
    )


def build_summary(
    prices: DataFrame,
    weather: DataFrame | None = None,
    generation: DataFrame | None = None,
) -> DataFrame:
    """Build the summary from cleaned prices, monthly weather and cleaned generation. Omitted feeds add no columns."""
    monthly = _aggregate_monthly_measures(prices, weather, generation, _SUM_AGG).drop(
        "price"
    )
    # The redundant join key forces a separate shuffle of the aggregated side, which is needed to split skewed months.
    # As this is a plain join on a unique key, the optimizer eliminates it if a query needs only the overall price.
    joined = with_month_number(filter_overall_prices(prices)).join(
        with_month_number(monthly), _NUMBERED_MONTH_KEY, "left"
    )
    return joined.drop("month_number")


def build_panel(
    prices: DataFrame,
    weather: DataFrame | None = None,
    generation: DataFrame | None = None,
) -> DataFrame:
    """Build the panel from the summary's inputs, keeping the latest record per key (the largest value on ties)."""
    return _aggregate_monthly_measures(prices, weather, generation, _LATEST_AGG).drop(
        "ingested_at"
    )


def build_panel_from_unique_records(
    prices: DataFrame, weather: DataFrame, generation: DataFrame
) -> DataFrame:
    """Build the panel from inputs that are known to have one row per key, which avoids a sort."""
    return _aggregate_monthly_measures(
        prices, weather, generation, _SINGLE_VALUE_AGG
    ).drop("ingested_at")


def _aggregate_monthly_measures(
    prices: DataFrame,
    weather: DataFrame | None,
    generation: DataFrame | None,
    agg_template: str,
) -> DataFrame:
    """Aggregate and join the feeds into one row for each state and month that has an overall price.

    Each feed is aggregated by month first, so the joins have no skewed keys and reuse the partitioning.
    """
    price_columns = {OVERALL_PRICE_SECTOR: "price", **SECTOR_COLUMNS}
    monthly = (
        prices.where(F.col("sectorid").isin(*price_columns) & F.expr(HAS_MONTH_KEY))
        .groupBy(*MONTH_KEY)
        .agg(*pivot_columns(agg_template.format("price"), "sectorid", price_columns))
        .where("price IS NOT NULL")
        .selectExpr(
            *MONTH_KEY,
            "price",
            *(f"cast({name} AS decimal(20,2))" for name in SECTOR_COLUMNS.values()),
        )
    )
    if weather is not None:
        monthly = monthly.join(
            weather.select(*MONTH_KEY, *WEATHER_MEASURES, "ingested_at"),
            [*MONTH_KEY],
            "left",
        )
    if generation is not None:
        generation_by_fuel = (
            generation.where(is_summary_fuel())
            .groupBy(*MONTH_KEY)
            .agg(
                *pivot_columns(
                    agg_template.format("generation"), "fueltypeid", FUEL_COLUMNS
                )
            )
            .selectExpr(
                *MONTH_KEY,
                *(f"cast({name} AS decimal(25,3))" for name in GENERATION_MEASURES),
            )
        )
        monthly = monthly.join(generation_by_fuel, [*MONTH_KEY], "left")
    return monthly


def add_column_comments(df: DataFrame) -> DataFrame:
    """Add each summary column's description and unit to the schema as a column comment."""
    return df.select(
        *(
            F.col(name).alias(name, metadata={"comment": SUMMARY_DESCRIPTIONS[name]})
            for name in df.columns
        )
    )


def filter_states_and_years(
    df: DataFrame,
    states: Collection[str] | None = None,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Filter to the given states and years; ``None`` disables the corresponding filter."""
    if states is not None:
        df = df.where(F.col("state").isin(list(states)))
    if years is not None:
        df = df.where(F.col("year").isin(list(years)))
    return df


def read_summary(
    spark: SparkSession,
    data_dir: str,
    *measures: str,
    states: Collection[str] | None = None,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Read the summary. If ``measures`` are given, return only those and the keys, and read only their records.

    From a warehouse, read the stored summary, or the merged panel (keys and measures only) if the panel is newer.
    Otherwise derive the summary on the fly, filtering each feed by state and year, because Spark would not push
    a later filter down through all the joins.
    """
    _validate_measures(measures)
    if (
        stored := read_latest_stored(spark, data_dir, SUMMARY_TABLE, MERGED_PANEL_TABLE)
    ) is not None:
        summary = filter_states_and_years(stored, states, years)
    else:
        feeds = _read_feeds(spark, data_dir, measures or MEASURES)
        prices, weather, generation = (
            None if df is None else filter_states_and_years(df, states, years)
            for df in feeds
        )
        summary = (
            filter_overall_prices(prices)
            if set(measures) == {"price"}
            else build_summary(prices, weather, generation)
        )
    return summary.select(*MONTH_KEY, *dict.fromkeys(measures)) if measures else summary


def read_panel(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    """Read the stored or merged panel, or else derive it on the fly. If ``measures`` are given, read only those."""
    _validate_measures(measures := measures or MEASURES)
    stored = read_latest_stored(spark, data_dir, PANEL_TABLE, MERGED_PANEL_TABLE)
    panel = (
        build_panel(*_read_feeds(spark, data_dir, measures))
        if stored is None
        else stored
    )
    return panel.select(*MONTH_KEY, *dict.fromkeys(measures))


def _validate_measures(measures: Sequence[str]) -> None:
    if unknown := set(measures) - set(MEASURES):
        raise ValueError(
            f"Unknown measures {sorted(unknown)}; choose from {', '.join(MEASURES)}."
        )


def _read_feeds(
    spark: SparkSession, data_dir: str, measures: Sequence[str]
) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    sector_codes = [code for code, name in SECTOR_COLUMNS.items() if name in measures]
    fuel_codes = [code for code, name in FUEL_COLUMNS.items() if name in measures]
    weather_measures = set(measures) & set(WEATHER_MEASURES)

    prices = read_clean(spark, data_dir, PRICES).where(
        F.col("sectorid").isin(OVERALL_PRICE_SECTOR, *sector_codes)
    )
    weather = generation = None
    if (
        weather_measures
        and (weather := read_latest_stored(spark, data_dir, "weather_monthly")) is None
    ):
        daily_reader = (
            read_daily
            if weather_measures - set(TEMPERATURE_MEASURES)
            else read_daily_temperatures
        )
        weather = monthly_weather(daily_reader(spark, data_dir))
    if fuel_codes:
        generation = read_clean(spark, data_dir, GENERATION).where(
            F.col("fueltypeid").isin(fuel_codes)
        )
    return prices, weather, generation


def state_month_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Replace ``state_month_summary``, the table that questions are asked of."""
    df = add_column_comments(
        add_transformed_at(
            build_summary(*_read_feeds(spark, data_dir, MEASURES)), run_time
        )
    )
    return Warehouse(spark, output_dir).store(SUMMARY_TABLE, df).drop("transformed_at")


def state_month_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``state_month_panel`` after validating that the staged rows are unique by state and month."""
    table = Warehouse(spark, output_dir).table(PANEL_TABLE)
    staged = table.stage(
        add_column_comments(build_panel(*_read_feeds(spark, data_dir, MEASURES)))
    )
    require_unique(table.read(version=staged), MONTH_KEY)
    table.publish(staged)
    return table.read()

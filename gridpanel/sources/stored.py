"""Look up derived tables stored by earlier jobs, so that queries do not have to recompute them."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from gridpanel.schemas import MONTH_KEY
from gridpanel.sources.inputs import catalog_name
from gridpanel.storage.keyed import KeyedTable
from gridpanel.storage.tables import Table, Warehouse

SUMMARY_TABLE = "state_month_summary"
PANEL_TABLE = "state_month_panel"
MERGED_PANEL_TABLE = "current_panel"

# Direct upstream dependencies of each table.
TABLE_DEPENDENCIES = {
    "clean_prices": ("raw_prices",),
    "clean_generation": ("raw_generation",),
    "weather_daily": ("raw_weather",),
    "weather_monthly": ("weather_daily",),
    **dict.fromkeys(
        (SUMMARY_TABLE, PANEL_TABLE, MERGED_PANEL_TABLE),
        ("clean_prices", "weather_monthly", "clean_generation"),
    ),
}


def get_merged_panel(warehouse: Warehouse) -> KeyedTable:
    """Return the panel table that update batches are merged into."""
    return KeyedTable(warehouse, MERGED_PANEL_TABLE, MONTH_KEY)


def read_latest_stored(
    spark: SparkSession, data_dir: str, *table_names: str
) -> DataFrame | None:
    """Read the most recently written of the given tables, dropping ``transformed_at``.

    Returns None if none exists or the latest is stale, meaning an upstream table was written after it. A catalog
    does not track write times, so the first existing table is used there.
    """
    if catalog_name(data_dir, ""):
        existing_names = filter(
            spark.catalog.tableExists,
            (catalog_name(data_dir, name) for name in table_names),
        )
        return next(
            (spark.table(name).drop("transformed_at") for name in existing_names), None
        )
    warehouse = Warehouse(spark, data_dir)

    def get_table(name: str) -> Table | KeyedTable:
        return (
            get_merged_panel(warehouse)
            if name == MERGED_PANEL_TABLE
            else warehouse.table(name)
        )

    @cache
    def get_write_time(name: str) -> int:
        return get_table(name).written_at()

    def get_upstream_write_time(name: str) -> int:
        return max(
            (
                max(get_write_time(source), get_upstream_write_time(source))
                for source in TABLE_DEPENDENCIES.get(name, ())
            ),
            default=0,
        )

    latest_name = max(table_names, key=get_write_time)
    is_fresh = get_write_time(latest_name) and get_write_time(
        latest_name
    ) >= get_upstream_write_time(latest_name)
    return get_table(latest_name).read().drop("transformed_at") if is_fresh else None

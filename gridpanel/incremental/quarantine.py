"""Quarantine updates rejected during a merge."""

from pyspark.sql import DataFrame

from gridpanel.storage.keyed import KeyedTable
from gridpanel.storage.tables import Warehouse


def get_quarantine_table(warehouse: Warehouse, updates_table: str) -> KeyedTable:
    """Return the table holding a feed's rejected updates from all deliveries, with their ``cause``."""
    return KeyedTable(warehouse, f"rejected_{updates_table}", ["update_id"])


def quarantine(
    warehouse: Warehouse, updates_table: str, rejected_df: DataFrame
) -> None:
    """Upsert rejected updates by ``update_id``, so each is stored once regardless of batching or redelivery."""
    table = get_quarantine_table(warehouse, updates_table)
    table.create(rejected_df.schema)
    table.change(rejected_df.distinct())

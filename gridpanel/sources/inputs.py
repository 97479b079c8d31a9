"""Read the input tables with their declared schemas.

A job's ``data_dir`` is a directory of Parquet inputs, a warehouse written by earlier jobs, or a namespace in the
session catalog, specified as ``catalog:<namespace>``.
"""

from pyspark.sql import DataFrame, SparkSession

from gridpanel.schemas import INPUT_SCHEMAS
from gridpanel.storage.tables import Warehouse
from gridpanel.storage.workspace import to_struct_type

CATALOG_PREFIX = "catalog:"


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def catalog_name(data_dir: str, table: str) -> str | None:
    """Return the qualified table name if ``data_dir`` is a catalog namespace, otherwise None."""
    return (
        f"{data_dir.removeprefix(CATALOG_PREFIX)}.{table}"
        if data_dir.startswith(CATALOG_PREFIX)
        else None
    )


def read_catalog_input(
    spark: SparkSession, qualified_name: str, table: str
) -> DataFrame:
    """Read a catalog table and conform it to the input schema declared for ``table``."""
    return spark.table(qualified_name).to(to_struct_type(INPUT_SCHEMAS[table]))


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from a catalog namespace, a warehouse or a directory of Parquet inputs."""
    if qualified_name := catalog_name(data_dir, table):
        return read_catalog_input(spark, qualified_name, table)
    warehouse_table = Warehouse(spark, data_dir).table(table)
    if warehouse_table.exists():
        return warehouse_table.read()
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(input_path(data_dir, table))

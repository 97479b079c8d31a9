"""Order-insensitive comparison of Spark results with DuckDB results or expected rows."""

import math
from datetime import date
from decimal import Decimal

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gridpanel.schemas import INPUT_SCHEMAS
from gridpanel.sources.inputs import input_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{input_path(data_dir, table)}'"
            )
        return pa.table(conn.sql(sql))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    result = actual.toArrow()
    assert _column_types(result) == _column_types(expected)
    assert result.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(result), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, nulls first. Decimals and dates become strings."""
    rows = (df.select(*columns) if columns else df).collect()
    normalized = [
        tuple(
            str(value) if isinstance(value, Decimal | date) else value for value in row
        )
        for row in rows
    ]
    return sorted(
        normalized, key=lambda row: [(value is not None, value) for value in row]
    )
